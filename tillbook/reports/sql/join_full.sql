SELECT customer_id, first_name, order_id, total_amount
FROM shop_customers FULL JOIN shop_orders USING (customer_id)
