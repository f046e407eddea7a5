WITH lines AS (
    SELECT
        *,
        quantity * CAST(item.unit_price AS DECIMAL(28, 2))
            * (100 - coalesce(discount_pct, 0)) * 0.01 AS net
    FROM shop_order_items AS item
),
totals AS (
    SELECT
        order_id, total_amount, count(item_id) AS n_items,
        CAST(coalesce(sum(net), 0) AS DECIMAL(30, 2)) AS items_amount
    FROM shop_orders LEFT JOIN lines USING (order_id)
    GROUP BY ALL
)
SELECT *, CAST(total_amount - items_amount AS DECIMAL(30, 2)) AS difference
FROM totals
WHERE n_items = 0 OR total_amount != items_amount
