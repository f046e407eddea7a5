WITH orders AS (SELECT * REPLACE (lower(strip_accents(status)) AS status) FROM shop_orders),
products AS (SELECT * REPLACE (lower(strip_accents(category)) AS category) FROM shop_products),
categories AS (
    SELECT
        category, max(unit_price) - min(unit_price) AS spread,
        -- The mean in millionths, rounded half away from zero in integers.
        sign(sum(unit_price)) * (((abs(sum(unit_price)) * 2000000)::HUGEINT + count(*)) // (2 * count(*)))
            * 0.000001 AS avg_price
    FROM products GROUP BY category
),
figures (report, row_key, value) AS (
    SELECT 'avg_price_by_category', category, avg_price::DECIMAL(28, 6) FROM categories
    UNION ALL SELECT 'having_avg_price', category, avg_price::DECIMAL(28, 6)
        FROM categories WHERE avg_price > 2000
    UNION ALL SELECT 'distinct_categories', category, NULL FROM categories
    UNION ALL SELECT 'price_range_by_category', category, spread FROM categories
    UNION ALL SELECT 'filter_status', order_id::TEXT, total_amount
        FROM orders WHERE status = 'delivered'
    UNION ALL SELECT 'filter_dates_excluding', order_id::TEXT, total_amount
        FROM orders WHERE status != 'cancelled' AND order_date BETWEEN '2024-08-10' AND '2024-08-25'
    UNION ALL SELECT 'filter_category_price', product_id::TEXT, unit_price
        FROM products WHERE category = 'electronics' AND unit_price > 2000
    UNION ALL SELECT 'filter_state_joined', customer_id::TEXT, NULL
        FROM shop_customers WHERE lower(strip_accents(state)) = 'maharashtra' AND year(join_date) = 2024
    UNION ALL SELECT 'revenue_by_status', status, sum(total_amount)::DECIMAL(22, 2)
        FROM orders GROUP BY status
    UNION ALL SELECT 'delivered_revenue', 'all', sum(total_amount)::DECIMAL(22, 2)
        FROM orders WHERE status = 'delivered'
    UNION ALL SELECT 'delivery_split', 'all', sum((status = 'delivered')::INT)::BIGINT FROM orders
)
SELECT report, row_key, value::DECIMAL(28, 6) AS value FROM figures
