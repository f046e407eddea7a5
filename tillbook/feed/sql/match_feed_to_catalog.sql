WITH missing(token) AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ])
),
records AS (
    SELECT record_no, list_distinct(regexp_extract_all(lower(product_name), '[^ ]+')) AS words
    FROM product_feed ANTI JOIN shop_products USING (product_id)
    WHERE product_name NOT IN (FROM missing)
),
products AS (
    SELECT product_id, list_distinct(regexp_extract_all(lower(product_name), '[^ ]+')) AS words
    FROM shop_products
),
pairs AS (
    SELECT record_no, product_id, count(*) AS shared, a.n + b.n - count(*) AS either
    FROM (SELECT record_no, len(words) AS n, unnest(words) AS word FROM records) AS a
    JOIN (SELECT product_id, len(words) AS n, unnest(words) AS word FROM products) AS b USING (word)
    GROUP BY record_no, product_id, a.n, b.n
),
best AS (
    SELECT record_no, product_id AS matched_product_id, shared / either AS similarity
    FROM pairs
    WHERE 5 * shared >= 4 * either
    QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY similarity DESC, product_id) = 1
)
SELECT record_no, matched_product_id, similarity FROM records LEFT JOIN best USING (record_no)
