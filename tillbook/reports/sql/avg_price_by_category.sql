-- Whole millionths keep the division exact; avg() would go through floating point.
WITH totals AS (
    SELECT category, CAST(sum(unit_price) * 1000000 AS HUGEINT) AS millionths, count(*) AS n
    FROM shop_products
    GROUP BY category
)
SELECT
    category,
    CAST(sign(millionths) * ((2 * abs(millionths) + n) // (2 * n)) * 0.000001 AS DECIMAL(14, 6))
        AS avg_price
FROM totals
