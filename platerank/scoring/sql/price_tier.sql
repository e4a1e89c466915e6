SELECT place_id, price_level,
       CASE price_level WHEN 'PRICE_LEVEL_INEXPENSIVE' THEN 1 WHEN 'PRICE_LEVEL_MODERATE' THEN 2
                        WHEN 'PRICE_LEVEL_EXPENSIVE' THEN 3 WHEN 'PRICE_LEVEL_VERY_EXPENSIVE' THEN 4
       END AS price_tier
FROM raw_restaurants
