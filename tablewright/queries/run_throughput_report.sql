-- Volume, failures and build times per week and format.
WITH outcomes AS (
    SELECT DISTINCT *, date_trunc('week', finished_at)::DATE AS week_start,
        status = 'ok' AND rows_written IS NOT NULL AND isfinite(duration_s) AND duration_s > 0 AS timed
    FROM run_outcomes
), weeks AS (
    SELECT week_start, grouping(file_format) = 1 AS all_formats, file_format, count(*) AS datasets,
        count(*) FILTER (status != 'ok') AS failed,
        sum(rows_written) FILTER (timed) / sum(duration_s) FILTER (timed) AS rows_per_second,
        list_sort(list(duration_s) FILTER (timed)) AS durations
    FROM outcomes GROUP BY GROUPING SETS ((week_start, file_format), (week_start))
)
SELECT * EXCLUDE (durations), durations[(len(durations) + 1) // 2] AS median_s,
    durations[(95 * len(durations) + 99) // 100] AS p95_s
FROM weeks
