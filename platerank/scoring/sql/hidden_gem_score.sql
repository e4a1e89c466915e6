SELECT place_id, rating, review_count, hidden_gem_score FROM {{restaurant_scores}}
