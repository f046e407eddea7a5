WITH sent_products AS (
    SELECT
        * REPLACE (
            coalesce(stock_qty, if(list_contains(omitted, 'stock_qty'), 0, NULL)) AS stock_qty
        ),
        stock_qty IS NULL AS stock_omitted
    FROM incoming_products
),
winners AS (
    SELECT * FROM sent_products
    WHERE product_id IS NOT NULL AND length(product_name) <= 100
        AND length(category) <= 50 AND length(brand) <= 50
        AND unit_price > 0 AND unit_price < 100000000 AND stock_qty BETWEEN 0 AND 2147483647
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id ORDER BY sent_at DESC NULLS LAST, row_id DESC
    )
),
merged AS (
    SELECT
        product_id,
        coalesce(sent.product_name, stored.product_name) AS product_name,
        coalesce(sent.category, stored.category) AS category,
        coalesce(sent.brand, stored.brand) AS brand,
        CAST(coalesce(sent.unit_price, stored.unit_price) AS DECIMAL(10, 2)) AS unit_price,
        CAST(coalesce(if(stock_omitted, NULL, sent.stock_qty), stored.stock_qty, 0) AS INT)
            AS stock_qty
    FROM shop_products AS stored FULL JOIN winners AS sent USING (product_id)
),
differing AS (FROM merged EXCEPT FROM shop_products)
SELECT *, CASE
    WHEN product_id NOT IN (SELECT product_id FROM shop_products) THEN 'inserted'
    WHEN product_id IN (SELECT product_id FROM differing) THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM merged
