-- The last successful save of each output path.
SELECT output_path, outcome_id, run_id, attempt_id, spec_path, rows_written,
    min(finished_at) OVER (PARTITION BY output_path) AS first_saved_at, finished_at AS last_saved_at,
    count(*) OVER (PARTITION BY output_path) AS times_saved
FROM (SELECT DISTINCT * FROM run_outcomes WHERE status = 'ok' AND output_path IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY output_path ORDER BY finished_at DESC, outcome_id DESC) = 1
