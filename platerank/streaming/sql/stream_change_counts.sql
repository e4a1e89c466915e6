SELECT date_trunc('week', detected_at)::DATE AS week_start, neighborhood,
       count(*) FILTER (change_type = 'INSERT') AS inserts,
       count(*) FILTER (change_type = 'UPDATE') AS updates,
       count(*) FILTER (change_type = 'UPDATE' AND new_rating > old_rating) AS rating_rises,
       count(*) FILTER (change_type = 'UPDATE' AND new_rating < old_rating) AS rating_falls
FROM (SELECT DISTINCT * FROM {{stg_cdc_events}}) LEFT JOIN raw_restaurants USING (place_id)
WHERE detected_at IS NOT NULL
GROUP BY ALL
