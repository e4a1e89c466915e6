WITH scores AS {{restaurant_scores}}
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY score DESC, place_id))::INT AS rank,
       place_id, score, name, neighborhood, rating, review_count, price_level
FROM {{category_members}}
QUALIFY rank <= 5
