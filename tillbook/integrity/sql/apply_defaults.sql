SELECT
    'incoming_customers' AS table_name, row_id,
    sent.is_premium IS NULL AND list_contains(omitted, 'is_premium') IS TRUE AS defaulted,
    if(defaulted, false, sent.is_premium) AS is_premium
FROM incoming_customers AS sent
UNION ALL BY NAME
SELECT
    'incoming_products' AS table_name, row_id,
    sent.stock_qty IS NULL AND list_contains(omitted, 'stock_qty') IS TRUE AS defaulted,
    if(defaulted, 0, sent.stock_qty) AS stock_qty
FROM incoming_products AS sent
UNION ALL BY NAME
SELECT
    'incoming_orders' AS table_name, row_id,
    sent.status IS NULL AND list_contains(omitted, 'status') IS TRUE AS defaulted,
    if(defaulted, 'Pending', sent.status) AS status
FROM incoming_orders AS sent
UNION ALL BY NAME
SELECT
    'incoming_order_items' AS table_name, row_id,
    sent.discount_pct IS NULL AND list_contains(omitted, 'discount_pct') IS TRUE AS defaulted,
    if(defaulted, 0, sent.discount_pct) AS discount_pct
FROM incoming_order_items AS sent
