-- The files that each requested path stands for.
WITH asked AS (
    SELECT DISTINCT spec_arg, rtrim(spec_arg, '/') || '/' AS prefix,
        spec_arg IN (SELECT spec_path FROM spec_files) AS is_file
    FROM run_requests WHERE spec_arg IS NOT NULL
)
SELECT spec_arg, spec_path, length(body) AS body_chars,
    CASE WHEN spec_path IS NOT NULL THEN NULL
        WHEN EXISTS (SELECT 1 FROM spec_files other WHERE starts_with(other.spec_path, prefix)) THEN 'no_specs'
        ELSE 'missing_path' END AS problem
FROM asked LEFT JOIN spec_files ON CASE WHEN is_file THEN spec_path = spec_arg
    ELSE starts_with(spec_path, prefix)
        AND regexp_full_match(substr(spec_path, length(prefix) + 1), '[^./][^/]*\.json') END
