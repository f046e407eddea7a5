WITH latest AS (
    SELECT order_id, status, changed_at
    FROM order_status_changes
    WHERE changed_at IS NOT NULL AND status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT
    order_id, customer_id, order_date, coalesce(latest.status, stored.status) AS status,
    total_amount, stored.status AS previous_status, changed_at
FROM shop_orders AS stored LEFT JOIN latest USING (order_id)
