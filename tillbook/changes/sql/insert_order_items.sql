WITH decided AS (
    SELECT row_id, batch_id, item_id, CASE
        WHEN item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
            OR unit_price IS NULL THEN 'not_null'
        WHEN quantity NOT BETWEEN -2147483648 AND 2147483647 OR abs(unit_price) >= 100000000
            OR abs(discount_pct) >= 1000 THEN 'type'
        WHEN quantity <= 0 OR unit_price <= 0 OR discount_pct NOT BETWEEN 0 AND 100 THEN 'check'
        WHEN order_id NOT IN (SELECT order_id FROM shop_orders)
            OR product_id NOT IN (SELECT product_id FROM shop_products) THEN 'foreign_key'
        WHEN item_id IN (SELECT item_id FROM shop_order_items)
            OR count(*) OVER (PARTITION BY batch_id, item_id) > 1 THEN 'primary_key'
    END AS violation
    FROM extra_order_items
),
batches AS (
    SELECT *, count(violation) OVER (PARTITION BY batch_id) = 0 AS is_sound FROM decided
),
ranked AS (
    SELECT *, batch_id = min(batch_id) OVER (PARTITION BY is_sound, item_id) AS is_first
    FROM batches
)
SELECT
    row_id, batch_id, item_id, violation,
    bool_and(is_sound AND is_first) OVER (PARTITION BY batch_id) AS inserted
FROM ranked
