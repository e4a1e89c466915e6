WITH first_inserts AS (
    SELECT first(event_id ORDER BY detected_at, event_id) FROM cdc_events
    WHERE change_type = 'INSERT' AND place_id IS NOT NULL AND detected_at IS NOT NULL
    GROUP BY place_id
)
SELECT event_id, place_id, change_type, detected_at,
       if(detected_at >= '2024-06-07', 'recent', 'first_insert') AS reason, count(*) AS copies
FROM cdc_events
WHERE detected_at >= '2024-06-07' OR event_id IN (FROM first_inserts)
GROUP BY ALL
