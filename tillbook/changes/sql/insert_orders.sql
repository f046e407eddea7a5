WITH sent_orders AS (
    SELECT * REPLACE (
        coalesce(status, if(list_contains(omitted, 'status'), 'Pending', NULL)) AS status
    )
    FROM incoming_orders
),
valid AS (
    SELECT row_id FROM sent_orders
    SEMI JOIN shop_customers USING (customer_id) ANTI JOIN shop_orders USING (order_id)
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
        AND status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
        AND total_amount >= 0 AND total_amount < 10000000000
        AND TRY_CAST(regexp_extract(order_date, '^[1-9]\d{3}-\d\d-\d\d$') AS DATE) IS NOT NULL
),
sound AS (
    SELECT batch_id FROM sent_orders
    GROUP BY batch_id
    HAVING bool_and(row_id IN (FROM valid)) AND count(DISTINCT order_id) = count(*)
),
ranked AS (
    SELECT *, batch_id = min(batch_id) OVER (PARTITION BY order_id) AS is_first
    FROM sent_orders SEMI JOIN sound USING (batch_id)
)
SELECT
    order_id, customer_id, TRY_CAST(order_date AS DATE) AS order_date, status,
    TRY_CAST(total_amount AS DECIMAL(12, 2)) AS total_amount
FROM ranked
QUALIFY bool_and(is_first) OVER (PARTITION BY batch_id)
