WITH RECURSIVE traits AS (
    SELECT customer_id, unnest([
        [regexp_replace(lower(trim(email, ' ')), '^([^+@]*)\+[^@]*@', '\1@')],
        [
            lower(trim(first_name, ' ')), lower(trim(last_name, ' ')),
            lower(trim(city, ' ')), lower(trim(state, ' '))
        ]
    ]) AS trait
    FROM shop_customers
),
firsts AS (SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY trait) AS b FROM traits),
links AS (SELECT a, b FROM firsts WHERE a != b UNION SELECT b, a FROM firsts WHERE a != b),
reached(customer_id, origin) AS (
    SELECT a, a FROM firsts GROUP BY a HAVING min(b) = a
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
),
persons AS (SELECT customer_id, min(origin) AS person_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY person_id) AS n_accounts FROM persons
