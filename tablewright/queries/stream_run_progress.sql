-- Each run's specs, counted by their last outcome.
WITH outcomes AS (
    SELECT *, bool_or(status != 'ok') OVER (PARTITION BY run_id, spec_path) AS has_failed,
        row_number() OVER (PARTITION BY run_id, spec_path ORDER BY finished_at DESC, outcome_id DESC) = 1 AS is_last
    FROM run_outcomes
)
SELECT run_id, count(*) FILTER (is_last) AS specs, count(*) FILTER (is_last AND status = 'ok') AS successful,
    specs - successful AS failed, count(*) FILTER (is_last AND status = 'ok' AND has_failed) AS recovered,
    count(DISTINCT attempt_id) AS attempts, max(finished_at) AS updated_at
FROM outcomes GROUP BY run_id
