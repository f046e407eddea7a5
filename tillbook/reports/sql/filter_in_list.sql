SELECT * FROM shop_products WHERE product_id IN (SELECT product_id FROM incoming_order_items)
