-- strip_accents also drops marks of other scripts, so this holds for Latin, Greek and Cyrillic.
SELECT
    lower(strip_accents(state)) AS state_key,
    lower(strip_accents(city)) AS city_key,
    count(*) AS n_customers,
    count(*) FILTER (is_premium) AS n_premium,
    count(DISTINCT (state, city)) AS n_spellings
FROM shop_customers
GROUP BY ALL
