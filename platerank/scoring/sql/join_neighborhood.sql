SELECT place_id, neighborhood, avg_rating, avg_review_count FROM {{score_workings}}
