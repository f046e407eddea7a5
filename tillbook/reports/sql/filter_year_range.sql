SELECT * FROM shop_customers WHERE year(join_date) = 2024
