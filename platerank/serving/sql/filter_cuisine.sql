FROM {{restaurant_scores}} WHERE contains(lower(to_json(all_types)), 'burger')
