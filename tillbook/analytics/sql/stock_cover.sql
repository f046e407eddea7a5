WITH sold AS (
    SELECT
        item.*, customer_id, order_date, category, product_name, product.unit_price AS list_price,
        quantity * CAST(item.unit_price AS DECIMAL(28, 2))
            * (100 - coalesce(discount_pct, 0)) * 0.01 AS net
    FROM shop_order_items AS item
    JOIN shop_orders USING (order_id)
    JOIN shop_products AS product USING (product_id)
    WHERE status != 'Cancelled'
),
totals AS (
    SELECT
        product_id, stock_qty, max(order_date) AS last_sold,
        CAST(coalesce(sum(quantity) FILTER (order_date >= DATE '2025-01-01'), 0) AS BIGINT)
            AS units_90d
    FROM shop_products
    LEFT JOIN (FROM sold WHERE order_date <= DATE '2025-03-31') USING (product_id)
    GROUP BY ALL
)
SELECT *, if(units_90d > 0, CAST(stock_qty AS BIGINT) * 90 / units_90d, NULL) AS days_of_cover
FROM totals
