SELECT count(*) AS n_rows, 11 AS n_columns FROM product_feed
