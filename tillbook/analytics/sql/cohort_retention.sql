WITH members AS (
    SELECT
        customer_id,
        CAST(date_trunc('month', join_date) AS DATE) AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', join_date)) AS cohort_size
    FROM shop_customers
),
sales AS (
    SELECT *, CAST(date_diff('month', cohort_month, order_date) AS INT) AS months_since
    FROM shop_orders JOIN members USING (customer_id)
    WHERE status != 'Cancelled'
)
SELECT
    cohort_month, months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention,
    CAST(sum(total_amount) AS DECIMAL(22, 2)) AS revenue
FROM sales
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
