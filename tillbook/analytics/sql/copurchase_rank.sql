WITH RECURSIVE members AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
links AS (
    SELECT
        a.product_id AS source, b.product_id AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id != b.product_id
    GROUP BY a.product_id, b.product_id
    HAVING count(*) >= 2
),
scores(iteration, product_id, n_neighbours, score, base) AS (
    SELECT 0, source, count(*), 1 / count(*) OVER (), 0.15 / count(*) OVER ()
    FROM links
    GROUP BY source
    UNION ALL
    SELECT iteration + 1, target, count(*), base + 0.85 * sum(score * share), base
    FROM scores JOIN links ON source = product_id
    WHERE iteration < 10
    GROUP BY iteration, target, base
)
SELECT product_id, n_neighbours, score FROM scores WHERE iteration = 10
