WITH members AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM members)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
    a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 3
