WITH shipped AS (
    SELECT order_id, min(changed_at) AS shipped_at
    FROM order_status_changes WHERE status = 'Shipped' AND changed_at IS NOT NULL
    GROUP BY order_id
),
timed AS (
    SELECT order_id, shipped_at, (
        SELECT (epoch_us(min(changed_at)) - epoch_us(shipped_at)) / 3600e6
        FROM order_status_changes AS later
        WHERE later.order_id = shipped.order_id AND status = 'Delivered' AND changed_at >= shipped_at
    ) AS transit_hours
    FROM shipped
)
SELECT
    state, count(*) AS n_shipped, count(transit_hours) AS n_delivered,
    avg(shipped_at::DATE - order_date) AS avg_days_to_ship,
    median(transit_hours) AS median_transit_hours, max(transit_hours) AS max_transit_hours
FROM timed JOIN shop_orders USING (order_id) LEFT JOIN shop_customers USING (customer_id)
GROUP BY state
