WITH priced AS (
    SELECT
        record_no,
        product_id,
        TRY_CAST(regexp_extract(
            translate(final_price, ' ,', ''), '^(?:\$|₹|Rs\.)?(-?(?:[0-9]+|[0-9]*\.[0-9]+))$', 1
        ) AS DECIMAL(10, 2)) AS price,
        unit_price AS list_price
    FROM product_feed JOIN shop_products USING (product_id)
)
SELECT
    *,
    CASE WHEN price BETWEEN 50 * list_price AND 200 * list_price
        THEN CAST(price * 0.01 AS DECIMAL(10, 2)) END AS suggested_price
FROM priced
WHERE price > 0 AND list_price > 0 AND (price >= 10 * list_price OR 10 * price <= list_price)
