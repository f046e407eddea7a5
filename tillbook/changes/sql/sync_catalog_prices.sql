WITH parsed AS (
    SELECT
        record_no,
        product_id,
        seller,
        TRY_CAST(regexp_extract(listed_on, '^[1-9]\d{3}-\d\d-\d\d$') AS DATE) AS listed_on,
        TRY_CAST(regexp_extract(
            translate(final_price, ' ,', ''), '^(?:\$|₹|Rs\.)?(-?(?:[0-9]+|[0-9]*\.[0-9]+))$', 1
        ) AS DECIMAL(10, 2)) AS price
    FROM product_feed
),
listings AS (
    FROM parsed WHERE product_id IS NOT NULL AND listed_on IS NOT NULL AND price > 0
),
latest AS (
    FROM listings
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY listed_on DESC, record_no DESC) = 1
)
SELECT
    product_id,
    stored.unit_price AS old_price,
    coalesce(price, stored.unit_price) AS unit_price,
    record_no,
    (price != stored.unit_price) IS TRUE AS changed
FROM shop_products AS stored LEFT JOIN latest USING (product_id)
