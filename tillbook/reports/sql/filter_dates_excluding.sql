SELECT *
FROM shop_orders
WHERE status != 'Cancelled' AND order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25'
