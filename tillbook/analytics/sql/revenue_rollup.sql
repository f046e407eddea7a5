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
placed AS (
    SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month
    FROM sold JOIN shop_customers USING (customer_id)
)
SELECT
    CASE grouping(state, category, order_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'category' WHEN 3 THEN 'state' ELSE 'all'
    END AS level,
    state, category, order_month,
    count(DISTINCT order_id) AS order_count,
    CAST(sum(quantity) AS BIGINT) AS units,
    CAST(sum(net) AS DECIMAL(30, 2)) AS net_sales
FROM placed
GROUP BY ROLLUP (state, category, order_month)
HAVING count(*) > 0
