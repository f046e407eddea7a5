WITH changes AS (FROM order_status_changes WHERE order_id IS NOT NULL AND changed_at IS NOT NULL)
SELECT
    order_id,
    min(changed_at) FILTER (status = 'Shipped') AS shipped_at,
    shipped_at + INTERVAL 120 HOURS AS due_at,
    min(changed_at) FILTER (status IN ('Delivered', 'Cancelled')) AS closed_at
FROM changes
GROUP BY order_id
HAVING (closed_at IS NULL OR closed_at > due_at) AND due_at < (SELECT max(changed_at) FROM changes)
