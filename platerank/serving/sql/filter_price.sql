FROM {{restaurant_scores}} WHERE price_level = 2
