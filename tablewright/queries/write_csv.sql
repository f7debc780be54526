-- People as they come back from CSV with either line ending.
SELECT unnest(['unix', 'windows']) AS line_ending, person_id,
    regexp_replace(given_name, '\r\n?', chr(10), 'g') AS given_name,
    regexp_replace(family_name, '\r\n?', chr(10), 'g') AS family_name,
    regexp_replace(email, '\r\n?', chr(10), 'g') AS email,
    birth_date, is_active, balance, regexp_replace(remarks, '\r\n?', chr(10), 'g') AS remarks, updated_at
FROM people
