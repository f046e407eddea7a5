SELECT * FROM product_feed ORDER BY record_no LIMIT 5
