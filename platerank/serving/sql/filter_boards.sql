WITH scores AS {{restaurant_scores}}
SELECT label AS neighborhood, cuisine, tier AS price_level, category,
       (row_number() OVER board)::INT AS rank, place_id, score
FROM {{category_members}} JOIN {{fitting_choices}} USING (place_id)
WINDOW board AS (PARTITION BY label, cuisine, tier, category ORDER BY score DESC, place_id)
QUALIFY rank <= 5
