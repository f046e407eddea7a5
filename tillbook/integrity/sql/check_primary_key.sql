SELECT
    'incoming_customers' AS table_name, customer_id AS key_value, count(*) AS n_rows,
    (customer_id IN (SELECT customer_id FROM shop_customers)) IS TRUE AS is_stored
FROM incoming_customers
GROUP BY customer_id, is_stored
HAVING customer_id IS NULL OR n_rows > 1 OR is_stored
UNION ALL
SELECT
    'incoming_products' AS table_name, product_id AS key_value, count(*) AS n_rows,
    (product_id IN (SELECT product_id FROM shop_products)) IS TRUE AS is_stored
FROM incoming_products
GROUP BY product_id, is_stored
HAVING product_id IS NULL OR n_rows > 1 OR is_stored
UNION ALL
SELECT
    'incoming_orders' AS table_name, order_id AS key_value, count(*) AS n_rows,
    (order_id IN (SELECT order_id FROM shop_orders)) IS TRUE AS is_stored
FROM incoming_orders
GROUP BY order_id, is_stored
HAVING order_id IS NULL OR n_rows > 1 OR is_stored
UNION ALL
SELECT
    'incoming_order_items' AS table_name, item_id AS key_value, count(*) AS n_rows,
    (item_id IN (SELECT item_id FROM shop_order_items)) IS TRUE AS is_stored
FROM incoming_order_items
GROUP BY item_id, is_stored
HAVING item_id IS NULL OR n_rows > 1 OR is_stored
