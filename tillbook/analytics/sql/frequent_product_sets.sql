WITH RECURSIVE members AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
baskets AS (SELECT count(DISTINCT order_id) AS n FROM members),
occurrences(order_id, products, n_baskets) AS (
    SELECT DISTINCT order_id, CAST([] AS BIGINT[]), (FROM baskets) FROM members
    UNION ALL
    SELECT
        order_id,
        list_append(products, product_id),
        count(*) OVER (PARTITION BY products, product_id) AS n_holding
    FROM occurrences JOIN members USING (order_id)
    WHERE (product_id > products[-1]) IS NOT FALSE
    QUALIFY n_holding >= 5 AND 1000 * n_holding >= (FROM baskets)
)
SELECT DISTINCT
    array_to_string(products, ',') AS product_ids,
    CAST(len(products) AS INT) AS n_products,
    n_baskets,
    n_baskets / (FROM baskets) AS support
FROM occurrences
WHERE len(products) > 1
