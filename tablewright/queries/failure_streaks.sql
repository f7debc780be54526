-- Each unbroken sequence of a spec's failures.
WITH placed AS (
    SELECT *, row_number() OVER by_time AS place, lead(finished_at) OVER by_time AS next_at
    FROM (SELECT DISTINCT * FROM run_outcomes)
    WINDOW by_time AS (PARTITION BY spec_path ORDER BY finished_at, outcome_id)
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY spec_path ORDER BY place) AS island
    FROM placed WHERE status != 'ok'
)
SELECT spec_path, first(outcome_id ORDER BY place) AS first_outcome_id, first(error_code ORDER BY place) AS first_error,
    count(*) AS failures, count(DISTINCT run_id) AS runs, min(finished_at) AS first_failed_at,
    max(finished_at) AS last_failed_at, last(next_at ORDER BY place) AS recovered_at
FROM islands GROUP BY spec_path, island
