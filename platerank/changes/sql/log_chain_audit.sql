WITH events AS (
    SELECT DISTINCT * FROM {{stg_cdc_events}} WHERE place_id IS NOT NULL AND detected_at IS NOT NULL
), chained AS (
    SELECT *, lag(events) OVER (PARTITION BY place_id ORDER BY detected_at, event_id) AS earlier
    FROM events
)
SELECT event_id, place_id, detected_at,
       CASE WHEN earlier IS NULL AND change_type = 'UPDATE' THEN 'starts_with_update'
            WHEN earlier IS NOT NULL AND change_type = 'INSERT' THEN 'extra_insert'
            WHEN change_type = 'UPDATE'
             AND (old_rating IS DISTINCT FROM earlier.new_rating
                  OR old_review_count IS DISTINCT FROM earlier.new_review_count) THEN 'broken_chain'
       END AS problem,
       earlier.event_id AS previous_event_id
FROM chained
WHERE problem IS NOT NULL
