SELECT place_id, COLUMNS('_fraction$') FROM {{restaurant_cards}}
