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
patterns AS (
    SELECT seller, concat_ws(
        ',',
        if(product_id IS NULL, 'product_id', NULL),
        if(product_name IS NULL, 'product_name', NULL),
        if(category IS NULL, 'category', NULL),
        if(brand IS NULL, 'brand', NULL),
        if(seller IS NULL, 'seller', NULL),
        if(final_price IS NULL, 'final_price', NULL),
        if(rating IS NULL, 'rating', NULL),
        if(review_count IS NULL, 'review_count', NULL),
        if(in_stock IS NULL, 'in_stock', NULL),
        if(listed_on IS NULL, 'listed_on', NULL),
        if(description IS NULL, 'description', NULL)
    ) AS missing_columns, count(*) AS n_records
    FROM cells
    GROUP BY ALL
)
SELECT *, n_records / sum(n_records) OVER (PARTITION BY seller) AS share FROM patterns
