-- An outcome for each saved or failure line.
WITH lines AS (
    SELECT *, (count(*) FILTER (kind = 'run_start') OVER (PARTITION BY run_id ORDER BY line_id))::INT AS attempt_no
    FROM {{run_log_parse}}
)
SELECT l.line_id, l.run_id, l.attempt_no, CASE l.kind WHEN 'saved' THEN 'ok' ELSE 'failed' END AS status,
    l.dataset_name, CASE l.kind WHEN 'saved' THEN l.file_path END AS output_path,
    r.file_format, r.rows_requested, r.duration_s,
    CASE l.kind WHEN 'failure' THEN l.file_path END AS spec_path, l.error_text, l.logged_at AS finished_at
FROM lines l LEFT JOIN lines r ON r.kind = 'response' AND r.run_id = l.run_id AND r.attempt_no = l.attempt_no
    AND r.dataset_name = l.dataset_name AND r.line_id < l.line_id
WHERE l.kind IN ('saved', 'failure')
QUALIFY row_number() OVER (PARTITION BY l.line_id ORDER BY r.line_id DESC) = 1
