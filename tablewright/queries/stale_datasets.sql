-- The build state of each spec.
WITH history AS (
    SELECT *, count(*) FILTER (status = 'ok')
        OVER (PARTITION BY spec_path ORDER BY finished_at DESC, outcome_id DESC) AS successes_since
    FROM (SELECT DISTINCT * FROM run_outcomes)
), builds AS (
    SELECT spec_path, modified_at,
        min(finished_at) FILTER (status = 'ok' AND successes_since = 1) AS last_built_at,
        min(run_id) FILTER (status = 'ok' AND successes_since = 1) AS last_run_id,
        count(*) FILTER (successes_since = 0) AS failures_since
    FROM spec_files LEFT JOIN history USING (spec_path)
    WHERE regexp_full_match(spec_path, '(?s)(.*/)?[^./][^/]*\.json')
    GROUP BY spec_path, modified_at
)
SELECT spec_path, CASE WHEN last_built_at IS NULL THEN 'never_built' WHEN failures_since > 0 THEN 'failing'
    WHEN modified_at > last_built_at THEN 'changed' ELSE 'fresh' END AS state,
    last_built_at, last_run_id, failures_since
FROM builds
