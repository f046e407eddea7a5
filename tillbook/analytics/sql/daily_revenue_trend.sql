WITH sales AS (FROM shop_orders WHERE status != 'Cancelled'),
calendar AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE)
        AS order_date
    FROM sales
),
daily AS (
    SELECT order_date, count(order_id) AS order_count, coalesce(sum(total_amount), 0) AS amount
    FROM calendar LEFT JOIN sales USING (order_date)
    GROUP BY ALL
)
SELECT
    order_date,
    order_count,
    CAST(amount AS DECIMAL(22, 2)) AS revenue,
    CAST(sum(amount) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS DECIMAL(22, 2)) AS revenue_7d,
    CAST(sum(amount) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date)
        AS DECIMAL(22, 2)) AS revenue_mtd
FROM daily
