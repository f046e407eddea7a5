WITH sent_products AS (
    SELECT
        * REPLACE (
            coalesce(stock_qty, if(list_contains(omitted, 'stock_qty'), 0, NULL)) AS stock_qty
        ),
        stock_qty IS NULL AS stock_omitted
    FROM incoming_products
),
sent_orders AS (
    SELECT * REPLACE (
        coalesce(status, if(list_contains(omitted, 'status'), 'Pending', NULL)) AS status
    )
    FROM incoming_orders
),
valid_customers AS (
    SELECT row_id FROM incoming_customers
    WHERE customer_id IS NOT NULL AND length(email) <= 100
        AND length(first_name) <= 50 AND length(last_name) <= 50
        AND length(city) <= 50 AND length(state) <= 50
        AND TRY_CAST(regexp_extract(join_date, '^[1-9]\d{3}-\d\d-\d\d$') AS DATE) IS NOT NULL
),
checked_customers AS (
    SELECT *, CASE
        WHEN row_id NOT IN (FROM valid_customers) THEN 'invalid'
        WHEN customer_id IN (SELECT customer_id FROM shop_customers)
            OR lower(email) IN (SELECT lower(email) FROM shop_customers) THEN 'already_stored'
    END AS verdict
    FROM incoming_customers
),
decided_customers AS (
    SELECT customer_id, CASE
        WHEN verdict IS NOT NULL THEN verdict
        WHEN row_id > min(row_id) OVER (PARTITION BY verdict, customer_id)
            OR row_id > min(row_id) OVER (PARTITION BY verdict, lower(email)) THEN 'repeated'
        ELSE 'inserted'
    END AS outcome
    FROM checked_customers
),
known_customers AS (
    SELECT customer_id FROM shop_customers
    UNION ALL SELECT customer_id FROM decided_customers WHERE outcome = 'inserted'
),
valid_products AS (
    SELECT row_id FROM sent_products
    WHERE product_id IS NOT NULL AND length(product_name) <= 100
        AND length(category) <= 50 AND length(brand) <= 50
        AND unit_price > 0 AND unit_price < 100000000 AND stock_qty BETWEEN 0 AND 2147483647
),
checked_products AS (
    SELECT *, CASE
        WHEN row_id NOT IN (FROM valid_products) THEN 'invalid'
        WHEN product_id IN (SELECT product_id FROM shop_products) THEN 'already_stored'
    END AS verdict
    FROM sent_products
),
decided_products AS (
    SELECT product_id, CASE
        WHEN verdict IS NOT NULL THEN verdict
        WHEN row_id > min(row_id) OVER (PARTITION BY verdict, product_id) THEN 'repeated'
        ELSE 'inserted'
    END AS outcome
    FROM checked_products
),
known_products AS (
    SELECT product_id FROM shop_products
    UNION ALL SELECT product_id FROM decided_products WHERE outcome = 'inserted'
),
valid_orders AS (
    SELECT row_id FROM sent_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
        AND status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
        AND total_amount >= 0 AND total_amount < 10000000000
        AND TRY_CAST(regexp_extract(order_date, '^[1-9]\d{3}-\d\d-\d\d$') AS DATE) IS NOT NULL
),
checked_orders AS (
    SELECT *, CASE
        WHEN row_id NOT IN (FROM valid_orders) THEN 'invalid'
        WHEN customer_id NOT IN (FROM known_customers)
            THEN 'orphan'
        WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'already_stored'
    END AS verdict
    FROM sent_orders
),
decided_orders AS (
    SELECT order_id, CASE
        WHEN verdict IS NOT NULL THEN verdict
        WHEN row_id > min(row_id) OVER (PARTITION BY verdict, order_id) THEN 'repeated'
        ELSE 'inserted'
    END AS outcome
    FROM checked_orders
),
known_orders AS (
    SELECT order_id FROM shop_orders
    UNION ALL SELECT order_id FROM decided_orders WHERE outcome = 'inserted'
),
valid_order_items AS (
    SELECT row_id FROM incoming_order_items
    WHERE item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
        AND quantity BETWEEN 1 AND 2147483647 AND unit_price > 0 AND unit_price < 100000000
        AND coalesce(discount_pct, 0) BETWEEN 0 AND 100
),
checked_order_items AS (
    SELECT *, CASE
        WHEN row_id NOT IN (FROM valid_order_items) THEN 'invalid'
        WHEN order_id NOT IN (FROM known_orders) OR product_id NOT IN (FROM known_products)
            THEN 'orphan'
        WHEN item_id IN (SELECT item_id FROM shop_order_items) THEN 'already_stored'
    END AS verdict
    FROM incoming_order_items
),
decided_order_items AS (
    SELECT item_id, CASE
        WHEN verdict IS NOT NULL THEN verdict
        WHEN row_id > min(row_id) OVER (PARTITION BY verdict, item_id) THEN 'repeated'
        ELSE 'inserted'
    END AS outcome
    FROM checked_order_items
),
outcomes(outcome) AS (
    SELECT unnest(['invalid', 'orphan', 'already_stored', 'repeated', 'inserted'])
)
SELECT 'customers' AS table_name, outcomes.outcome, count(decided.outcome) AS n_rows
FROM outcomes LEFT JOIN decided_customers AS decided USING (outcome) GROUP BY ALL
UNION ALL
SELECT 'products' AS table_name, outcomes.outcome, count(decided.outcome) AS n_rows
FROM outcomes LEFT JOIN decided_products AS decided USING (outcome) GROUP BY ALL
UNION ALL
SELECT 'orders' AS table_name, outcomes.outcome, count(decided.outcome) AS n_rows
FROM outcomes LEFT JOIN decided_orders AS decided USING (outcome) GROUP BY ALL
UNION ALL
SELECT 'order_items' AS table_name, outcomes.outcome, count(decided.outcome) AS n_rows
FROM outcomes LEFT JOIN decided_order_items AS decided USING (outcome) GROUP BY ALL
