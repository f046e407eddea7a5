WITH findings AS (
    SELECT 'incoming_products' AS table_name, row_id, unnest([
        if(unit_price <= 0, 'unit_price', NULL),
        if(stock_qty < 0, 'stock_qty', NULL)
    ]) AS finding
    FROM incoming_products
    UNION ALL
    SELECT 'incoming_orders' AS table_name, row_id, unnest([
        if(total_amount < 0, 'total_amount', NULL),
        if(status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled'), 'status', NULL)
    ]) AS finding
    FROM incoming_orders
    UNION ALL
    SELECT 'incoming_order_items' AS table_name, row_id, unnest([
        if(quantity <= 0, 'quantity', NULL),
        if(unit_price <= 0, 'unit_price', NULL),
        if(discount_pct NOT BETWEEN 0 AND 100, 'discount_pct', NULL)
    ]) AS finding
    FROM incoming_order_items
)
SELECT table_name, row_id, finding AS column_name
FROM findings
WHERE finding IS NOT NULL
