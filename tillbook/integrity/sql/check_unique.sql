WITH emails AS (
    SELECT lower(email) AS email, true AS is_stored FROM shop_customers
    UNION ALL
    SELECT lower(email), false FROM incoming_customers WHERE email IS NOT NULL
)
SELECT email, count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_incoming
FROM emails
GROUP BY email
HAVING count(*) > 1
