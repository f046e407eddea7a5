WITH balances AS (
    SELECT
        product_id, adjusted_at, adjustment_id, qty_change,
        CAST(stock_qty + sum(qty_change) OVER (
            PARTITION BY product_id ORDER BY adjusted_at, adjustment_id
        ) AS BIGINT) AS balance
    FROM (SELECT DISTINCT * FROM stock_adjustments) JOIN shop_products USING (product_id)
    WHERE qty_change IS NOT NULL AND adjusted_at IS NOT NULL
)
SELECT
    product_id,
    CAST(adjusted_at AS DATE) AS stock_date,
    CAST(sum(greatest(qty_change, 0)) AS BIGINT) AS units_in,
    CAST(-sum(least(qty_change, 0)) AS BIGINT) AS units_out,
    last(balance ORDER BY adjusted_at, adjustment_id) AS closing_stock,
    min(balance) AS lowest_stock
FROM balances
GROUP BY ALL
