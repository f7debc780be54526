-- People as they come back from JSON Lines.
SELECT person_id, family_name, balance, remarks, fax, languages, home, updated_at, 8 AS key_count FROM people
