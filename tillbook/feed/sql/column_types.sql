WITH missing(token) AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ])
),
cells AS (
    SELECT
        record_no,
        product_id,
        if(product_name IN (FROM missing), NULL, product_name) AS product_name,
        if(category IN (FROM missing), NULL, category) AS category,
        if(brand IN (FROM missing), NULL, brand) AS brand,
        if(seller IN (FROM missing), NULL, seller) AS seller,
        if(final_price IN (FROM missing), NULL, final_price) AS final_price,
        if(rating IN (FROM missing), NULL, rating) AS rating,
        if(review_count IN (FROM missing), NULL, review_count) AS review_count,
        if(in_stock IN (FROM missing), NULL, in_stock) AS in_stock,
        if(listed_on IN (FROM missing), NULL, listed_on) AS listed_on,
        if(description IN (FROM missing), NULL, description) AS description
    FROM product_feed
),
names AS (
    SELECT column_name, CAST(position AS INT) AS position
    FROM unnest([
        'product_id', 'product_name', 'category', 'brand', 'seller', 'final_price', 'rating',
        'review_count', 'in_stock', 'listed_on', 'description'
    ]) WITH ORDINALITY AS listed(column_name, position)
),
present AS (
    UNPIVOT (SELECT * REPLACE (CAST(product_id AS VARCHAR) AS product_id) FROM cells)
    ON COLUMNS(* EXCLUDE (record_no)) INTO NAME column_name VALUE cell
)
SELECT
    column_name,
    CASE
        WHEN column_name = 'product_id' THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '-?([0-9]+|[0-9]*\.[0-9]+)')) THEN 'double'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS data_type
FROM names LEFT JOIN present USING (column_name)
GROUP BY column_name
