SELECT event_id, place_id, detected_at, old_rating, new_rating
FROM {{stg_cdc_events}}
WHERE change_type = 'UPDATE' AND detected_at >= '2024-06-07'
  AND place_id IS NOT NULL AND old_rating + new_rating IS NOT NULL
