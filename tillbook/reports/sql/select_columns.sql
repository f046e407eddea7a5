SELECT first_name, last_name, city FROM shop_customers
