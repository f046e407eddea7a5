WITH buyers AS (
    SELECT
        customer_id, max(order_date) AS last_order, count(*) AS order_count,
        CAST(sum(total_amount) AS DECIMAL(22, 2)) AS total_spent
    FROM shop_orders SEMI JOIN shop_customers USING (customer_id)
    WHERE status != 'Cancelled'
    GROUP BY ALL
)
SELECT
    *,
    CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INT)
        AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INT)
        AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INT)
        AS spend_score
FROM buyers
