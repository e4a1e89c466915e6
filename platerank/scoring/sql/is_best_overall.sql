SELECT place_id, rating, review_count, avg_review_count, is_best_overall FROM {{score_workings}}
