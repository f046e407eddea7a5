SELECT status, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(22, 2)) AS total_revenue
FROM shop_orders
GROUP BY ALL
ORDER BY total_revenue DESC, status
