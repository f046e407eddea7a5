SELECT category, max(unit_price) AS max_price, min(unit_price) AS min_price
FROM shop_products
GROUP BY ALL
