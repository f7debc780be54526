-- The datasets with requests after their last saved line.
WITH lines AS (
    SELECT *, max(line_id) FILTER (kind = 'saved') OVER (PARTITION BY run_id, dataset_name) AS last_save
    FROM {{run_log_parse}}
)
SELECT run_id, dataset_name, count(*) AS open_requests, arg_max(logged_at, line_id) AS requested_at,
    arg_max(rows_requested, line_id) AS rows_requested, count(last_save) > 0 AS saved_before
FROM lines WHERE kind = 'request' AND (last_save IS NULL OR line_id > last_save) GROUP BY run_id, dataset_name
