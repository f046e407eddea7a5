SELECT 'table_scan' AS report, 'basics' AS section, count(*) AS row_count FROM shop_customers
UNION ALL
SELECT 'select_columns', 'basics', count(*) FROM shop_customers
UNION ALL
SELECT 'distinct_categories', 'basics', count(DISTINCT category) FROM shop_products
UNION ALL
SELECT 'filter_status', 'filtering', count(*) FROM shop_orders WHERE status = 'Delivered'
UNION ALL
SELECT 'filter_category_price', 'filtering', count(*)
FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000
UNION ALL
SELECT 'filter_state_joined', 'filtering', count(*)
FROM shop_customers WHERE state = 'Maharashtra' AND year(join_date) = 2024
UNION ALL
SELECT 'filter_dates_excluding', 'filtering', count(*)
FROM shop_orders
WHERE status != 'Cancelled' AND order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25'
UNION ALL
SELECT 'filter_since', 'filtering', count(*) FROM shop_orders WHERE order_date >= DATE '2024-08-15'
UNION ALL
SELECT 'filter_year_range', 'filtering', count(*) FROM shop_customers WHERE year(join_date) = 2024
UNION ALL
SELECT 'count_orders', 'aggregation', 1
UNION ALL
SELECT 'delivered_revenue', 'aggregation', 1
UNION ALL
SELECT 'avg_price_by_category', 'aggregation', count(DISTINCT category) FROM shop_products
UNION ALL
SELECT 'revenue_by_status', 'aggregation', count(DISTINCT status) FROM shop_orders
UNION ALL
SELECT 'price_range_by_category', 'aggregation', count(DISTINCT category) FROM shop_products
UNION ALL
SELECT 'having_avg_price', 'aggregation', count(*)
FROM (
    SELECT category FROM shop_products
    GROUP BY category HAVING sum(unit_price) >= 2000.0000005 * count(*)
)
UNION ALL
SELECT 'join_inner', 'joins', count(*) FROM shop_orders JOIN shop_customers USING (customer_id)
UNION ALL
SELECT 'join_left', 'joins', count(*) FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
UNION ALL
SELECT 'join_order_lines', 'joins', count(*)
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
UNION ALL
SELECT 'price_tiers', 'advanced', count(*) FROM shop_products
UNION ALL
SELECT 'delivery_split', 'advanced', 1
