WITH latest AS (
    SELECT order_id, status, changed_at
    FROM order_status_changes
    WHERE changed_at IS NOT NULL AND status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT
    coalesce(latest.status, stored.status) AS status,
    count(*) AS order_count,
    CAST(sum(total_amount) AS DECIMAL(22, 2)) AS total_revenue
FROM shop_orders AS stored LEFT JOIN latest USING (order_id)
GROUP BY ALL
