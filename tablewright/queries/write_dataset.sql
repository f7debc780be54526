-- The orgs as they come back from each file format.
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM orgs
