-- The spec type and parameters of each described column.
WITH typed AS (
    SELECT *, lower(data_type) AS t,
        CASE WHEN t IN ('tinyint', 'smallint', 'int', 'bigint') THEN 'int'
            WHEN t IN ('float', 'double') OR t LIKE 'decimal(%,%)' THEN 'decimal'
            WHEN t IN ('date', 'timestamp') THEN t END AS family,
        try_cast(regexp_extract(t, ',(\d+)\)', 1) AS INT) AS declared,
        CASE WHEN family = 'int' OR declared = 0 THEN '-?(0|[1-9]\d*)'
            WHEN family = 'decimal' THEN '-?(0|[1-9]\d*)\.\d{' || coalesce(declared, 4) || '}'
            WHEN family = 'date' THEN '\d{4}-\d\d-\d\d'
            WHEN family = 'timestamp' THEN '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d' END AS form,
        list_sort([c FOR c IN categories IF c.value IS NOT NULL AND c.n > 0]) AS counted
    FROM {{current_entries}}
), chosen AS (
    SELECT *, regexp_full_match(min_value, form) AND regexp_full_match(max_value, form)
        AND CASE WHEN family IN ('int', 'decimal') THEN try_cast(min_value AS DOUBLE) <= try_cast(max_value AS DOUBLE)
            ELSE try_cast(min_value AS TIMESTAMP) <= try_cast(max_value AS TIMESTAMP) END AS usable,
        CASE WHEN null_count = row_count THEN 'expr'
            WHEN family = 'int' AND usable AND null_count = 0 AND distinct_count = row_count THEN 'sequence'
            WHEN len(counted) > 0 THEN 'choice'
            WHEN usable THEN family
            WHEN t = 'string' AND max_length > 0 THEN 'pattern'
            ELSE 'unknown_type' END AS spec_type
    FROM typed
)
SELECT table_name, column_name, ((greatest(row_count, 0)::HUGEINT + 500) // 1000)::BIGINT AS num_rows, spec_type,
    CASE WHEN row_count != 0 AND null_count / row_count > 0
        THEN least((200 * null_count::HUGEINT + row_count) // (2 * row_count::HUGEINT), 100)
        ELSE 0 END::INT AS null_pct,
    CASE WHEN spec_type IN ('sequence', family) THEN min_value END AS low,
    CASE WHEN spec_type = family THEN max_value END AS high,
    CASE WHEN spec_type = 'decimal' THEN coalesce(declared, 2) END AS places,
    CASE WHEN spec_type = 'pattern' THEN repeat('?', least(max_length, 32)) END AS pattern_format,
    CASE WHEN spec_type = 'choice' THEN array_to_string([c.value || '=' || c.n FOR c IN counted], '|') END AS choices
FROM chosen
