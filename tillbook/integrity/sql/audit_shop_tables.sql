-- An export has the declared types and no nulls in required columns, so those rules are left out.
WITH findings AS (
    SELECT 'customers' AS table_name, coalesce(
        if(length(first_name) > 50, ['type', 'first_name'], NULL),
        if(length(last_name) > 50, ['type', 'last_name'], NULL),
        if(length(email) > 100, ['type', 'email'], NULL),
        if(length(city) > 50, ['type', 'city'], NULL),
        if(length(state) > 50, ['type', 'state'], NULL),
        if(customer_id > first_id, ['unique', 'email'], NULL)
    ) AS finding
    FROM (
        SELECT *, min(customer_id) OVER (PARTITION BY lower(email)) AS first_id FROM shop_customers
    )
    UNION ALL
    SELECT 'products', coalesce(
        if(length(product_name) > 100, ['type', 'product_name'], NULL),
        if(length(category) > 50, ['type', 'category'], NULL),
        if(length(brand) > 50, ['type', 'brand'], NULL),
        if(unit_price <= 0, ['check', 'unit_price'], NULL),
        if(stock_qty < 0, ['check', 'stock_qty'], NULL)
    )
    FROM shop_products
    UNION ALL
    SELECT 'orders', coalesce(
        if(length(status) > 20, ['type', 'status'], NULL),
        if(status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled'), NULL, ['check', 'status']),
        if(total_amount < 0, ['check', 'total_amount'], NULL),
        if(parent.customer_id IS NULL, ['foreign_key', 'customer_id'], NULL)
    )
    FROM shop_orders LEFT JOIN shop_customers AS parent USING (customer_id)
    UNION ALL
    SELECT 'order_items', coalesce(
        if(quantity <= 0, ['check', 'quantity'], NULL),
        if(item.unit_price <= 0, ['check', 'unit_price'], NULL),
        if(discount_pct NOT BETWEEN 0 AND 100, ['check', 'discount_pct'], NULL),
        if(shop_orders.order_id IS NULL, ['foreign_key', 'order_id'], NULL),
        if(shop_products.product_id IS NULL, ['foreign_key', 'product_id'], NULL)
    )
    FROM shop_order_items AS item
    LEFT JOIN shop_orders USING (order_id)
    LEFT JOIN shop_products USING (product_id)
)
SELECT table_name, finding[1] AS rule, finding[2] AS column_name, count(*) AS n_rows
FROM findings
WHERE finding IS NOT NULL
GROUP BY ALL
