SELECT order_id, order_date, first_name, last_name, total_amount
FROM shop_orders JOIN shop_customers USING (customer_id)
