-- Each profiling compared with the one before it.
WITH entries AS (
    SELECT table_name, profiled_at, column_name, lower(data_type) AS data_type,
        CASE WHEN row_count > 0 THEN null_count / row_count END AS null_share,
        list_distinct([c.value FOR c IN categories]) AS labels,
        dense_rank() OVER (PARTITION BY table_name ORDER BY profiled_at) AS step
    FROM dictionary_entries
    QUALIFY row_number() OVER (PARTITION BY table_name, profiled_at, column_name ORDER BY entry_id DESC) = 1
), steps AS (
    SELECT table_name, step, profiled_at AS step_at,
        lag(profiled_at) OVER (PARTITION BY table_name ORDER BY step) AS previous_at
    FROM (SELECT DISTINCT table_name, step, profiled_at FROM entries)
)
SELECT table_name, step_at AS profiled_at, column_name, previous_at,
    CASE WHEN a.data_type IS NULL THEN 'added' WHEN b.data_type IS NULL THEN 'removed'
        WHEN a.data_type != b.data_type THEN 'retyped' ELSE 'kept' END AS change_kind,
    a.data_type AS old_type, b.data_type AS new_type, b.null_share - a.null_share AS null_share_change,
    (len(list_distinct(list_concat(a.labels, b.labels))) - len(a.labels) + 0 * len(b.labels))::INT AS categories_added,
    (categories_added + len(a.labels) - len(b.labels))::INT AS categories_removed
FROM (SELECT * REPLACE (step + 1 AS step) FROM entries) a
FULL JOIN entries b USING (table_name, step, column_name)
JOIN steps USING (table_name, step)
WHERE previous_at IS NOT NULL
