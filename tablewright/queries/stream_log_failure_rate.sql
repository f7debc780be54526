-- Saved and failure lines in each hour that starts on a quarter.
WITH windows AS (
    SELECT kind, time_bucket(INTERVAL 15 MINUTES, logged_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {{log_messages}} WHERE kind IN ('saved', 'failure')
)
SELECT window_start, count(*) FILTER (kind = 'saved') AS successful, count(*) FILTER (kind = 'failure') AS failed,
    failed / count(*) AS failure_rate
FROM windows GROUP BY window_start
