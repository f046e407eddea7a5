WITH totals AS (
    SELECT
        product_id, stock_qty AS opening, count(qty_change) AS n_adjustments,
        CAST(coalesce(sum(qty_change), 0) AS BIGINT) AS net_change
    FROM shop_products LEFT JOIN (SELECT DISTINCT * FROM stock_adjustments) USING (product_id)
    GROUP BY ALL
)
SELECT
    product_id, n_adjustments, net_change, opening + net_change AS stock_qty,
    opening + net_change < 0 AS below_zero
FROM totals
