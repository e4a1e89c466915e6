FROM {{restaurant_scores}}
LEFT JOIN {{neighborhood_stats}} USING (neighborhood)
LEFT JOIN {{rating_velocity}} USING (place_id)
