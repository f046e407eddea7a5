SELECT
    customer_id,
    count(*) AS order_count,
    CAST(sum(total_amount) AS DECIMAL(22, 2)) AS total_revenue,
    rank() OVER (ORDER BY sum(total_amount) DESC) AS revenue_rank
FROM shop_orders
GROUP BY customer_id
ORDER BY total_revenue DESC, customer_id
