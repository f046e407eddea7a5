WITH order_days AS (
    SELECT DISTINCT customer_id, order_date
    FROM shop_orders SEMI JOIN shop_customers USING (customer_id)
    WHERE status != 'Cancelled'
),
gaps AS (
    SELECT
        *,
        CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
            AS INT) AS gap
    FROM order_days
)
SELECT
    customer_id, count(*) AS n_order_days,
    arg_min(gap, order_date) FILTER (gap IS NOT NULL) AS first_gap_days,
    CAST(median(gap) AS DOUBLE) AS median_gap_days, max(gap) AS max_gap_days
FROM gaps
GROUP BY customer_id
HAVING count(*) > 1
