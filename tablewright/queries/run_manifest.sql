-- Each outcome once, with its attempt's number and whether it is its spec's last in the run.
WITH outcomes AS (
    SELECT *, min(finished_at) OVER (PARTITION BY run_id, attempt_id) AS first_at
    FROM (SELECT DISTINCT * FROM run_outcomes)
)
SELECT outcome_id, run_id, attempt_id,
    (dense_rank() OVER (PARTITION BY run_id ORDER BY first_at, attempt_id))::INT AS attempt_no,
    spec_path, dataset_name, status, error_code, rows_written, output_path, finished_at,
    row_number() OVER (PARTITION BY run_id, spec_path ORDER BY finished_at DESC, outcome_id DESC) = 1 AS is_latest
FROM outcomes
