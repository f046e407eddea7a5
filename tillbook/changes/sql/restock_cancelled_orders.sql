WITH latest AS (
    SELECT order_id, status FROM order_status_changes
    WHERE changed_at IS NOT NULL AND status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
returned AS (
    SELECT product_id, count(DISTINCT order_id) AS n_orders, sum(quantity)::BIGINT AS units
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN latest USING (order_id)
    WHERE latest.status = 'Cancelled' AND shop_orders.status != 'Cancelled' AND quantity > 0
    GROUP BY product_id
)
SELECT
    product_id, stock_qty AS stock_before, coalesce(n_orders, 0) AS n_orders,
    coalesce(units, 0) AS units_returned, stock_qty + coalesce(units, 0) AS stock_qty
FROM shop_products LEFT JOIN returned USING (product_id)
