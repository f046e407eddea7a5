WITH sold AS (
    SELECT
        item.*, customer_id, order_date, category, product_name, product.unit_price AS list_price,
        quantity * CAST(item.unit_price AS DECIMAL(28, 2))
            * (100 - coalesce(discount_pct, 0)) * 0.01 AS net
    FROM shop_order_items AS item
    JOIN shop_orders USING (order_id)
    JOIN shop_products AS product USING (product_id)
    WHERE status != 'Cancelled'
)
SELECT
    CASE WHEN list_price < 1000 THEN 'Budget' WHEN list_price <= 3000 THEN 'Mid-Range'
        ELSE 'Premium' END AS price_tier,
    is_premium,
    count(*) AS n_lines,
    count(*) FILTER (discount_pct > 0) AS discounted_lines,
    CAST(sum(quantity * CAST(unit_price AS DECIMAL(28, 2))) AS DECIMAL(30, 2)) AS gross_sales,
    CAST(sum(quantity * CAST(unit_price AS DECIMAL(28, 2)) - net) AS DECIMAL(30, 2))
        AS discount_amount
FROM sold JOIN shop_customers USING (customer_id)
GROUP BY ALL
