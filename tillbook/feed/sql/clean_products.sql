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
)
SELECT DISTINCT
    * EXCLUDE (record_no),
    1 AS quantity,
    CAST(TRY_CAST(regexp_extract(
        translate(final_price, ' ,', ''), '^(?:\$|₹|Rs\.)?(-?(?:[0-9]+|[0-9]*\.[0-9]+))$', 1
    ) AS DECIMAL(10, 2)) AS DECIMAL(12, 2)) AS total_amount
FROM cells
WHERE COLUMNS(*) IS NOT NULL
