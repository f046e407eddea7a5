WITH histories AS (
    SELECT
        order_id,
        min(changed_at) FILTER (status = 'Shipped') AS shipped,
        min(changed_at) FILTER (status = 'Delivered') AS delivered,
        min(changed_at) FILTER (status = 'Cancelled') AS cancelled,
        count(DISTINCT change_id) > count(DISTINCT status) AS set_twice
    FROM order_status_changes
    WHERE order_id IS NOT NULL AND changed_at IS NOT NULL
        AND status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
    GROUP BY order_id
)
SELECT order_id, 'delivered_before_shipped' AS problem FROM histories WHERE delivered < shipped
UNION ALL
SELECT order_id, 'shipped_after_cancelled' FROM histories WHERE cancelled < shipped
UNION ALL
SELECT order_id, 'delivered_and_cancelled'
FROM histories WHERE delivered IS NOT NULL AND cancelled IS NOT NULL
UNION ALL
SELECT order_id, 'status_set_twice' FROM histories WHERE set_twice
