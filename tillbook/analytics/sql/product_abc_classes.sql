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
    SELECT product_id, CAST(coalesce(sum(net), 0) AS DECIMAL(30, 2)) AS net_sales
    FROM shop_products LEFT JOIN sold USING (product_id)
    GROUP BY ALL
),
running AS (
    SELECT
        *,
        sum(net_sales) OVER (ORDER BY net_sales DESC, product_id) AS through,
        sum(net_sales) OVER () AS total
    FROM totals
)
SELECT product_id, net_sales, CAST(through AS DECIMAL(30, 2)) AS cumulative_sales, CASE
    WHEN 100 * (through - net_sales) < 80 * total THEN 'A'
    WHEN 100 * (through - net_sales) < 95 * total THEN 'B'
    ELSE 'C'
END AS abc_class
FROM running
