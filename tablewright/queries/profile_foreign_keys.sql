-- How far each integer column is contained in each key.
WITH cells AS (
    SELECT 'orgs.org_id' AS name, org_id AS value FROM orgs
    UNION ALL SELECT 'orgs.parent_id', parent_id FROM orgs
    UNION ALL SELECT 'people.person_id', person_id FROM people
    UNION ALL SELECT 'people.org_id', org_id FROM people
    UNION ALL SELECT 'people.grade', grade FROM people
    UNION ALL SELECT 'enrollments.enrollment_id', enrollment_id FROM enrollments
    UNION ALL SELECT 'enrollments.person_id', person_id FROM enrollments
    UNION ALL SELECT 'enrollments.org_id', org_id FROM enrollments
    UNION ALL SELECT 'enrollments.credits', credits FROM enrollments
), parents AS (
    SELECT name, count(*) AS size FROM cells GROUP BY name HAVING count(DISTINCT value) = count(*)
)
SELECT child.name AS child_column, parents.name AS parent_column,
    count(DISTINCT child.value) AS child_values, count(DISTINCT found.value) AS matched_values,
    count(child.value) - count(found.value) AS orphan_rows,
    matched_values / nullif(child_values, 0) AS containment, matched_values / size AS coverage
FROM cells child JOIN parents ON parents.name != child.name
LEFT JOIN cells found ON found.name = parents.name AND found.value = child.value
GROUP BY child.name, parents.name, size
