-- The attempts in each run's log.
WITH numbered AS (
    SELECT *, (count(*) FILTER (kind = 'run_start') OVER (PARTITION BY run_id ORDER BY line_id))::INT AS attempt_no
    FROM {{log_messages}}
), inside AS (
    SELECT * FROM numbered WHERE attempt_no > 0
    QUALIFY line_id <= coalesce(min(line_id) FILTER (kind = 'run_end') OVER (PARTITION BY run_id, attempt_no), line_id)
)
SELECT run_id, attempt_no,
    min(logged_at) FILTER (kind = 'run_start') AS started_at,
    min(logged_at) FILTER (kind = 'run_end') AS ended_at,
    ended_at IS NULL AS stopped,
    substr(arg_min(message, line_id) FILTER (kind = 'spec_count'), 15)::BIGINT AS spec_count,
    count(*) FILTER (kind = 'saved') AS successful,
    count(*) FILTER (kind = 'failure') AS failed,
    spec_count - successful - failed AS unfinished
FROM inside GROUP BY run_id, attempt_no
