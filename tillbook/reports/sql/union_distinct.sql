SELECT first_name, last_name, email, city, state FROM shop_customers
UNION
SELECT first_name, last_name, email, city, state FROM incoming_customers
