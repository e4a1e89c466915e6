SELECT response_id, pos, place_id FROM {{scan_responses}} WHERE place_id <> ''
