-- The formats that cover a hundredth of a text column.
WITH cells AS (
    SELECT 'orgs' AS table_name, * FROM (UNPIVOT (SELECT org_name, org_kind FROM orgs) ON COLUMNS(*))
    UNION ALL
    SELECT 'people', * FROM (UNPIVOT (
        SELECT person_role, given_name, family_name, email, phone, badge_code, remarks, fax FROM people) ON COLUMNS(*))
    UNION ALL
    SELECT 'enrollments', * FROM (UNPIVOT (SELECT course_code, subject, enroll_state FROM enrollments) ON COLUMNS(*))
)
SELECT table_name, name AS column_name,
    regexp_replace(regexp_replace(value, '[0-9]', '#', 'g'), '[A-Z]', '?', 'g') AS pattern_format,
    count(*) AS n, n / sum(n) OVER (PARTITION BY table_name, name) AS share, count(DISTINCT value) AS distinct_values
FROM cells GROUP BY table_name, name, pattern_format
QUALIFY 100 * n >= sum(n) OVER (PARTITION BY table_name, name)
