SELECT place_id, rating, avg_rating, first_seen_at, newcomer_score FROM {{score_workings}}
