FROM {{project_recommendation}} WHERE is_best_overall ORDER BY rating_score DESC, place_id LIMIT 20
