WITH findings AS (
    SELECT 'incoming_customers' AS table_name, row_id, unnest([
        if(first_name IS NULL, 'first_name', NULL),
        if(last_name IS NULL, 'last_name', NULL),
        if(email IS NULL, 'email', NULL),
        if(city IS NULL, 'city', NULL),
        if(state IS NULL, 'state', NULL),
        if(join_date IS NULL, 'join_date', NULL)
    ]) AS finding
    FROM incoming_customers
    UNION ALL
    SELECT 'incoming_products' AS table_name, row_id, unnest([
        if(product_name IS NULL, 'product_name', NULL),
        if(category IS NULL, 'category', NULL),
        if(brand IS NULL, 'brand', NULL),
        if(unit_price IS NULL, 'unit_price', NULL),
        if(stock_qty IS NULL AND list_contains(omitted, 'stock_qty') IS NOT TRUE, 'stock_qty', NULL)
    ]) AS finding
    FROM incoming_products
    UNION ALL
    SELECT 'incoming_orders' AS table_name, row_id, unnest([
        if(customer_id IS NULL, 'customer_id', NULL),
        if(order_date IS NULL, 'order_date', NULL),
        if(status IS NULL AND list_contains(omitted, 'status') IS NOT TRUE, 'status', NULL),
        if(total_amount IS NULL, 'total_amount', NULL)
    ]) AS finding
    FROM incoming_orders
    UNION ALL
    SELECT 'incoming_order_items' AS table_name, row_id, unnest([
        if(order_id IS NULL, 'order_id', NULL),
        if(product_id IS NULL, 'product_id', NULL),
        if(quantity IS NULL, 'quantity', NULL),
        if(unit_price IS NULL, 'unit_price', NULL)
    ]) AS finding
    FROM incoming_order_items
)
SELECT table_name, row_id, finding AS column_name
FROM findings
WHERE finding IS NOT NULL
