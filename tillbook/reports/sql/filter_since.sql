SELECT * FROM shop_orders WHERE order_date >= DATE '2024-08-15'
