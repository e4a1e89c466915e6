SELECT place_id, review_count, hidden_gem_score, is_hidden_gem FROM {{restaurant_scores}}
