SELECT * FROM (FROM product_feed ORDER BY record_no DESC LIMIT 5) ORDER BY record_no
