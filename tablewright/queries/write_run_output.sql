-- The datasets of a run that holds the whole roster.
SELECT 'orgs' AS dataset_name, 'csv' AS file_format, 'ok' AS status, count(*) AS rows_written, count(*) AS rows_stored
FROM orgs
UNION ALL SELECT 'people', 'json', 'ok', count(*), count(*) FROM people
UNION ALL SELECT 'enrollments', 'parquet', 'ok', count(*), count(*) FROM enrollments
