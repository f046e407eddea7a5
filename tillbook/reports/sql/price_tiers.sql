SELECT
    product_name,
    unit_price,
    CASE WHEN unit_price < 1000 THEN 'Budget' WHEN unit_price <= 3000 THEN 'Mid-Range'
        ELSE 'Premium' END AS price_tier
FROM shop_products
