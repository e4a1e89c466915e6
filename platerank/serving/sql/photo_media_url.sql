SELECT place_id, photo_link FROM {{restaurant_cards}}
