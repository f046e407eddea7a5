WITH items AS (
    SELECT DISTINCT item_id, product_id, quantity, unit_price, sent_at
    FROM incoming_order_items
    WHERE item_id IS NOT NULL AND sent_at IS NOT NULL
        AND quantity BETWEEN 1 AND 2147483647 AND unit_price > 0 AND unit_price < 100000000
)
SELECT
    date_trunc('hour', sent_at) AS hour_start, category, count(*) AS n_items,
    CAST(sum(quantity) AS BIGINT) AS units,
    CAST(sum(quantity * CAST(items.unit_price AS DECIMAL(28, 2))) AS DECIMAL(30, 2)) AS gross_amount
FROM items JOIN shop_products USING (product_id)
GROUP BY ALL
