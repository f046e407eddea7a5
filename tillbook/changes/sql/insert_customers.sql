WITH valid AS (
    SELECT row_id FROM incoming_customers
    WHERE customer_id IS NOT NULL AND length(email) <= 100
        AND length(first_name) <= 50 AND length(last_name) <= 50
        AND length(city) <= 50 AND length(state) <= 50
        AND TRY_CAST(regexp_extract(join_date, '^[1-9]\d{3}-\d\d-\d\d$') AS DATE) IS NOT NULL
        AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
        AND lower(email) NOT IN (SELECT lower(email) FROM shop_customers)
),
sound AS (
    SELECT batch_id FROM incoming_customers
    GROUP BY batch_id
    HAVING bool_and(row_id IN (FROM valid))
        AND count(DISTINCT customer_id) = count(*) AND count(DISTINCT lower(email)) = count(*)
),
ranked AS (
    SELECT *, batch_id = min(batch_id) OVER (PARTITION BY customer_id)
        AND batch_id = min(batch_id) OVER (PARTITION BY lower(email)) AS is_first
    FROM incoming_customers SEMI JOIN sound USING (batch_id)
)
SELECT *, false AS is_new FROM shop_customers
UNION ALL
SELECT
    customer_id, first_name, last_name, email, city, state, TRY_CAST(join_date AS DATE),
    coalesce(is_premium, if(list_contains(omitted, 'is_premium'), false, NULL)), true
FROM ranked
QUALIFY bool_and(is_first) OVER (PARTITION BY batch_id)
