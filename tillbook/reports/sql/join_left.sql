SELECT customer_id, first_name, order_id, total_amount
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
