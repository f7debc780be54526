-- The lines of the single CSV file of people.
SELECT 1::BIGINT AS line_no, 'person_id,org_id,birth_date,is_active,balance' AS line_text
UNION ALL
SELECT row_number() OVER (ORDER BY person_id) + 1,
    concat(person_id, ',', org_id, ',', birth_date, ',', is_active, ',', balance)
FROM people
