SELECT place_id, price_label FROM {{restaurant_cards}}
