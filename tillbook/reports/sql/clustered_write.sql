SELECT * FROM shop_orders WHERE status = 'Delivered' AND order_date >= DATE '2024-08-15'
