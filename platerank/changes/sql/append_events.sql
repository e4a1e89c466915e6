FROM cdc_events
UNION ALL
SELECT event_id, place_id, change_type, old_value, new_value, detected_at FROM {{cdc_cycle}}
