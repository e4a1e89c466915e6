SELECT 'stg_restaurants' AS view_name, count(*) AS row_count, count(DISTINCT place_id) AS places
FROM {{stg_restaurants}}
UNION ALL
SELECT 'stg_cdc_events', count(*), count(DISTINCT place_id) FROM {{stg_cdc_events}}
