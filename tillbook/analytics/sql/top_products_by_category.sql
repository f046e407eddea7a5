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
        category, product_id, product_name, CAST(sum(quantity) AS BIGINT) AS units,
        CAST(sum(net) AS DECIMAL(30, 2)) AS net_sales
    FROM sold
    GROUP BY ALL
)
SELECT
    category,
    CAST(row_number() OVER (PARTITION BY category ORDER BY net_sales DESC, product_id) AS INT)
        AS position,
    product_id, product_name, units, net_sales
FROM totals
QUALIFY position <= 5
