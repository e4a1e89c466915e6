SELECT place_id, rating, avg_rating, first_seen_at, is_new_spot FROM {{score_workings}}
