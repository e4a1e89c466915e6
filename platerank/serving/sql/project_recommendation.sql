SELECT place_id, name, rating, review_count, price_level, neighborhood, address, website,
       photo_url, all_types, hours, COLUMNS('_score$|^is_'), first_seen_at
FROM {{restaurant_scores}}
