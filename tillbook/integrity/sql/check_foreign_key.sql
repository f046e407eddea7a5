WITH orphans(table_name, column_name, missing_id) AS (
    SELECT 'shop_orders', 'customer_id', customer_id
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'incoming_orders', 'customer_id', customer_id
    FROM incoming_orders
    ANTI JOIN shop_customers USING (customer_id) ANTI JOIN incoming_customers USING (customer_id)
    UNION ALL
    SELECT 'shop_order_items', 'order_id', order_id
    FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'incoming_order_items', 'order_id', order_id
    FROM incoming_order_items
    ANTI JOIN shop_orders USING (order_id) ANTI JOIN incoming_orders USING (order_id)
    UNION ALL
    SELECT 'shop_order_items', 'product_id', product_id
    FROM shop_order_items ANTI JOIN shop_products USING (product_id)
    UNION ALL
    SELECT 'incoming_order_items', 'product_id', product_id
    FROM incoming_order_items
    ANTI JOIN shop_products USING (product_id) ANTI JOIN incoming_products USING (product_id)
)
SELECT table_name, column_name, missing_id, count(*) AS n_rows
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
