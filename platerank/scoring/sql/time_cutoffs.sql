SELECT event_id, detected_at, detected_at >= '2024-06-07' AS for_velocity,
       detected_at >= '2024-01-09' AS for_newcomer,
       detected_at >= '2024-01-09 12:00:00' AS for_new_spot
FROM {{stg_cdc_events}}
