-- The fake user of each enrollment id, from portable draws.
WITH draws AS (
    SELECT enrollment_id, [
        ('0x' || substr(md5(concat('42|users|', purpose, '|', enrollment_id - 1)), 1, 13))::BIGINT
        FOR purpose IN ['age|v', 'balance|v', 'signup_date|v', 'plan|v', 'code|n', 'code|p0', 'code|p2', 'code|p3',
            'nation|v']] AS h
    FROM (SELECT DISTINCT enrollment_id FROM enrollments)
), nations AS (
    SELECT n_name, row_number() OVER (ORDER BY n_name) - 1 AS place FROM (SELECT DISTINCT n_name FROM nation)
)
SELECT enrollment_id, 18 + h[1] % 63 AS age, ((h[2] % 100001) * 0.01)::DECIMAL(18, 2) AS balance,
    DATE '2020-01-01' + (h[3] % 1827)::INT AS signup_date,
    CASE WHEN h[4] % 10 < 7 THEN 'free' WHEN h[4] % 10 < 9 THEN 'pro' ELSE 'team' END AS plan,
    CASE WHEN h[5] % 100 >= 20 THEN concat(chr((65 + h[6] % 26)::INT), '-', h[7] % 10, h[8] % 10) END AS code,
    n_name AS nation, concat('user', enrollment_id, '@example.com') AS email
FROM draws JOIN nations ON place = h[9] % (SELECT count(*) FROM nations)
