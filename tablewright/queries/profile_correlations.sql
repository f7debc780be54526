-- Pearson and Spearman correlations of each pair of the enrollments' numbers.
WITH names AS (
    SELECT unnest(['attendance', 'credits', 'fee', 'score', 'study_hours']) AS name, unnest([1, 2, 3, 4, 5]) AS place
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, a.place AS i, b.place AS j
    FROM names a JOIN names b ON a.name < b.name
), points AS (
    SELECT i, j, numbers[i] AS x, numbers[j] AS y
    FROM (SELECT [attendance, credits::DOUBLE, fee::DOUBLE, score, study_hours] AS numbers FROM enrollments)
    JOIN pairs ON isfinite(numbers[i]) AND isfinite(numbers[j])
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY i, j ORDER BY x) + (count(*) OVER (PARTITION BY i, j, x) - 1) / 2 AS rank_x,
        rank() OVER (PARTITION BY i, j ORDER BY y) + (count(*) OVER (PARTITION BY i, j, y) - 1) / 2 AS rank_y
    FROM points
)
SELECT column_a, column_b, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rank_x, rank_y) END AS spearman
FROM pairs LEFT JOIN ranked USING (i, j) GROUP BY column_a, column_b
