SELECT
    CAST(sum(CAST(status = 'Delivered' AS INT)) AS BIGINT) AS delivered_orders,
    CAST(sum(CAST(status != 'Delivered' AS INT)) AS BIGINT) AS not_delivered_orders
FROM shop_orders
