SELECT row_number() OVER (ORDER BY neighborhood NULLS LAST) AS sort_order, neighborhood
FROM raw_restaurants WHERE rating IS NOT NULL GROUP BY neighborhood
