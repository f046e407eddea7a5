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
lowest AS (SELECT product_id, listed_on, min(price) AS feed_price FROM listings GROUP BY ALL),
sold AS (FROM shop_order_items JOIN shop_orders USING (order_id))
SELECT
    item_id, sold.product_id, order_date, unit_price, listed_on, feed_price,
    unit_price - feed_price AS price_gap
FROM sold
ASOF LEFT JOIN lowest ON sold.product_id = lowest.product_id AND order_date >= listed_on
