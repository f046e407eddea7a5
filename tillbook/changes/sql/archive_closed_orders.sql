WITH lines AS (
    SELECT order_id, count(*) AS n_items, sum(quantity) AS units
    FROM shop_order_items GROUP BY order_id
)
SELECT
    if(order_date < '2024-01-01' AND status IN ('Delivered', 'Cancelled'), 'archive', 'live') AS place,
    date_trunc('month', order_date)::DATE AS order_month,
    count(order_date) AS n_orders,
    coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_amount,
    coalesce(sum(n_items), 0)::BIGINT AS n_items,
    coalesce(sum(units), 0)::BIGINT AS units
FROM shop_orders FULL JOIN lines USING (order_id)
GROUP BY place, order_month
