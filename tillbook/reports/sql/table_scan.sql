SELECT customer_id, first_name, last_name, email, city, state, join_date, is_premium
FROM shop_customers
