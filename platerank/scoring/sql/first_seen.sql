SELECT place_id, min(detected_at) AS first_seen_at
FROM cdc_events WHERE change_type = 'INSERT' AND place_id IS NOT NULL GROUP BY ALL
