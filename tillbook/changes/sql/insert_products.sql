WITH sent_products AS (
    SELECT
        * REPLACE (
            coalesce(stock_qty, if(list_contains(omitted, 'stock_qty'), 0, NULL)) AS stock_qty
        ),
        stock_qty IS NULL AS stock_omitted
    FROM incoming_products
),
decided AS (
    SELECT row_id, batch_id, product_id, CASE
        WHEN product_id IS NULL OR product_name IS NULL OR category IS NULL OR brand IS NULL
            OR unit_price IS NULL OR stock_qty IS NULL THEN 'not_null'
        WHEN length(product_name) > 100 OR length(category) > 50 OR length(brand) > 50
            OR abs(unit_price) >= 100000000
            OR stock_qty NOT BETWEEN -2147483648 AND 2147483647 THEN 'type'
        WHEN unit_price <= 0 OR stock_qty < 0 THEN 'check'
        WHEN product_id IN (SELECT product_id FROM shop_products)
            OR count(*) OVER (PARTITION BY batch_id, product_id) > 1 THEN 'primary_key'
    END AS violation
    FROM sent_products
),
batches AS (
    SELECT *, count(violation) OVER (PARTITION BY batch_id) = 0 AS is_sound FROM decided
),
ranked AS (
    SELECT *, batch_id = min(batch_id) OVER (PARTITION BY is_sound, product_id) AS is_first
    FROM batches
)
SELECT
    row_id, batch_id, product_id, violation,
    bool_and(is_sound AND is_first) OVER (PARTITION BY batch_id) AS inserted
FROM ranked
