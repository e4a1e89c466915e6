SELECT place_id, detected_at, old_value, new_value FROM {{cdc_cycle}}
