SELECT place_id, detected_at, event_id FROM {{cdc_cycle}}
