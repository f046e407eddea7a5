SELECT DISTINCT category FROM shop_products
