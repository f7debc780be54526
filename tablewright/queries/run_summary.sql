-- The totals of each attempt.
WITH outcomes AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, attempt_id, status = 'ok', error_code) AS alike
    FROM (SELECT DISTINCT * FROM run_outcomes)
)
SELECT run_id, attempt_id, count(*) AS total,
    count(*) FILTER (status = 'ok') AS successful,
    count(*) FILTER (status != 'ok') AS failed,
    coalesce(sum(rows_written) FILTER (status = 'ok'), 0)::BIGINT AS rows_written,
    max(finished_at) AS finished_at,
    first(error_code ORDER BY alike DESC, error_code) FILTER (status != 'ok' AND error_code IS NOT NULL) AS top_error
FROM outcomes GROUP BY run_id, attempt_id
