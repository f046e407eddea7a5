SELECT * FROM shop_customers WHERE state = 'Maharashtra' AND year(join_date) = 2024
