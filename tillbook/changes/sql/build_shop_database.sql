WITH loaded_customers AS (
    SELECT customer_id FROM shop_customers
    WHERE customer_id IS NOT NULL AND length(email) <= 100
        AND length(first_name) <= 50 AND length(last_name) <= 50
        AND length(city) <= 50 AND length(state) <= 50
    QUALIFY customer_id = min(customer_id) OVER (PARTITION BY lower(email))
),
loaded_products AS (
    SELECT product_id FROM shop_products
    WHERE product_id IS NOT NULL AND length(product_name) <= 100
        AND length(category) <= 50 AND length(brand) <= 50
        AND unit_price > 0 AND unit_price < 100000000 AND stock_qty BETWEEN 0 AND 2147483647
),
loaded_orders AS (
    SELECT order_id FROM shop_orders SEMI JOIN loaded_customers USING (customer_id)
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
        AND status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
        AND total_amount >= 0 AND total_amount < 10000000000
),
loaded_order_items AS (
    SELECT item_id FROM shop_order_items
    SEMI JOIN loaded_orders USING (order_id) SEMI JOIN loaded_products USING (product_id)
    WHERE item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
        AND quantity BETWEEN 1 AND 2147483647 AND unit_price > 0 AND unit_price < 100000000
        AND coalesce(discount_pct, 0) BETWEEN 0 AND 100
)
SELECT
    'customers' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM shop_customers) - count(*) AS rejected_count
FROM loaded_customers
UNION ALL
SELECT
    'products' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM shop_products) - count(*) AS rejected_count
FROM loaded_products
UNION ALL
SELECT
    'orders' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM shop_orders) - count(*) AS rejected_count
FROM loaded_orders
UNION ALL
SELECT
    'order_items' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM shop_order_items) - count(*) AS rejected_count
FROM loaded_order_items
