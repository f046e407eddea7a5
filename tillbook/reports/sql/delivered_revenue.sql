SELECT CAST(sum(total_amount) FILTER (status = 'Delivered') AS DECIMAL(22, 2)) AS delivered_revenue
FROM shop_orders
