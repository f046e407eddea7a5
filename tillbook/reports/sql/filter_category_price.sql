SELECT * FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000
