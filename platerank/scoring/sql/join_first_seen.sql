SELECT place_id, first_seen_at, ingested_at FROM {{restaurant_scores}}
