SELECT place_id, badges FROM {{restaurant_cards}}
