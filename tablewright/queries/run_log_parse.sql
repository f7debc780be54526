-- The typed fields of each log line.
WITH lines AS (
    SELECT *, CASE WHEN kind IN ('request', 'response')
        THEN regexp_extract(message, '^[^\]]+\] (?:Calling )?POST ([^ ]+)', 1) END AS url
    FROM {{log_messages}}
)
SELECT line_id, run_id, logged_at, log_level, kind,
    CASE WHEN kind IN ('request', 'response', 'saved')
        THEN regexp_extract(message, '^.([^\]]+)', 1) END AS dataset_name,
    regexp_extract(url, '([A-Za-z]+)\?[^?]*$', 1) AS file_format,
    regexp_extract(url, '(\d+)&[^&]*$', 1)::BIGINT AS rows_requested,
    CASE WHEN kind = 'response' THEN regexp_extract(message, '([\d.]+)s$', 1)::DOUBLE END AS duration_s,
    CASE kind WHEN 'saved' THEN substr(message, strpos(message, ']') + 11)
        WHEN 'failure' THEN substr(message, 26, strpos(message, ': ') - 26) END AS file_path,
    CASE WHEN kind = 'failure' THEN substr(message, strpos(message, ': ') + 2) END AS error_text
FROM lines
