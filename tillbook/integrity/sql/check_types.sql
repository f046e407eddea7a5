WITH findings AS (
    SELECT 'incoming_customers' AS table_name, row_id, unnest([
        if(length(first_name) > 50, ['first_name', 'too_long'], NULL),
        if(length(last_name) > 50, ['last_name', 'too_long'], NULL),
        if(length(email) > 100, ['email', 'too_long'], NULL),
        if(length(city) > 50, ['city', 'too_long'], NULL),
        if(length(state) > 50, ['state', 'too_long'], NULL),
        if(join_date IS NOT NULL
            AND TRY_CAST(regexp_extract(join_date, '^[1-9]\d{3}-\d\d-\d\d$') AS DATE) IS NULL,
            ['join_date', 'bad_date'], NULL)
    ]) AS finding
    FROM incoming_customers
    UNION ALL
    SELECT 'incoming_products' AS table_name, row_id, unnest([
        if(length(product_name) > 100, ['product_name', 'too_long'], NULL),
        if(length(category) > 50, ['category', 'too_long'], NULL),
        if(length(brand) > 50, ['brand', 'too_long'], NULL),
        if(abs(unit_price) >= 100000000, ['unit_price', 'out_of_range'], NULL),
        if(stock_qty NOT BETWEEN -2147483648 AND 2147483647, ['stock_qty', 'out_of_range'], NULL)
    ]) AS finding
    FROM incoming_products
    UNION ALL
    SELECT 'incoming_orders' AS table_name, row_id, unnest([
        if(order_date IS NOT NULL
            AND TRY_CAST(regexp_extract(order_date, '^[1-9]\d{3}-\d\d-\d\d$') AS DATE) IS NULL,
            ['order_date', 'bad_date'], NULL),
        if(length(status) > 20, ['status', 'too_long'], NULL),
        if(abs(total_amount) >= 10000000000, ['total_amount', 'out_of_range'], NULL)
    ]) AS finding
    FROM incoming_orders
    UNION ALL
    SELECT 'incoming_order_items' AS table_name, row_id, unnest([
        if(quantity NOT BETWEEN -2147483648 AND 2147483647, ['quantity', 'out_of_range'], NULL),
        if(abs(unit_price) >= 100000000, ['unit_price', 'out_of_range'], NULL),
        if(abs(discount_pct) >= 1000, ['discount_pct', 'out_of_range'], NULL)
    ]) AS finding
    FROM incoming_order_items
)
SELECT table_name, row_id, finding[1] AS column_name, finding[2] AS problem
FROM findings
WHERE finding IS NOT NULL
