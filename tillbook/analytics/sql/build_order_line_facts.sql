WITH lines AS (
    SELECT
        *,
        quantity * CAST(item.unit_price AS DECIMAL(28, 2))
            * (100 - coalesce(discount_pct, 0)) * 0.01 AS net
    FROM shop_order_items AS item
)
SELECT
    item_id, order_id, product_id, customer_id, order_date,
    CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    status, state, is_premium, category, brand, quantity,
    CAST(quantity * CAST(lines.unit_price AS DECIMAL(28, 2)) AS DECIMAL(22, 2)) AS gross_amount,
    CAST(net AS DECIMAL(22, 2)) AS net_amount
FROM lines
JOIN shop_orders USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN shop_products USING (product_id)
