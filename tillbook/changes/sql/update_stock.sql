WITH decided AS (
    SELECT *, CASE
        WHEN (product_id IN (SELECT product_id FROM incoming_order_items)) IS NOT TRUE
            THEN 'not_listed'
        WHEN stock_qty >= 1 THEN 'updated'
        ELSE 'refused'
    END AS outcome
    FROM shop_products
)
SELECT * REPLACE (stock_qty - CAST(outcome = 'updated' AS INT) AS stock_qty) FROM decided
