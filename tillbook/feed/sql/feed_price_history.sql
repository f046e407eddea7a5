WITH missing(token) AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ])
),
parsed AS (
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
daily AS (
    SELECT product_id, seller, listed_on AS valid_from, arg_max(price, record_no) AS price
    FROM listings
    WHERE seller NOT IN (FROM missing)
    GROUP BY ALL
),
starts AS (
    FROM daily
    QUALIFY price IS DISTINCT FROM
        lag(price) OVER (PARTITION BY product_id, seller ORDER BY valid_from)
)
SELECT
    product_id, seller, valid_from,
    lead(valid_from) OVER (PARTITION BY product_id, seller ORDER BY valid_from) AS valid_to, price
FROM starts
