SELECT place_id, review_count, avg_review_count, popularity_score FROM {{score_workings}}
