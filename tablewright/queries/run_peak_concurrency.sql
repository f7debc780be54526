-- The most datasets in flight, and the busy time, of each attempt.
WITH flights AS (
    SELECT DISTINCT outcome_id, run_id, attempt_id, epoch_us(finished_at) AS end_us,
        epoch_us(finished_at) - (duration_s::VARCHAR::DECIMAL(18, 3) * 1000)::BIGINT * 1000 AS start_us
    FROM run_outcomes WHERE duration_s BETWEEN 0.001 AND 1e9
), measured AS (
    SELECT *,
        (SELECT count(*) FROM flights other WHERE other.run_id = f.run_id AND other.attempt_id = f.attempt_id
            AND other.start_us <= f.start_us AND f.start_us < other.end_us) AS in_flight,
        max(end_us) OVER (PARTITION BY run_id, attempt_id ORDER BY start_us, outcome_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM flights f
)
SELECT run_id, attempt_id, count(*) AS datasets, max(in_flight) AS peak, peak > 5 AS over_default,
    (sum(greatest(end_us - greatest(start_us, covered_to), 0)) // 1000)::BIGINT AS busy_ms
FROM measured GROUP BY run_id, attempt_id
