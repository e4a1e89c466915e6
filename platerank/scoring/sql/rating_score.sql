SELECT place_id, rating, rating_score FROM {{restaurant_scores}}
