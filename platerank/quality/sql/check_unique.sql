SELECT 'place_snapshots' AS table_name, place_id AS key_value, run_ts, count(*) AS occurrences,
       count(DISTINCT place_snapshots) AS versions
FROM place_snapshots GROUP BY place_id, run_ts HAVING count(*) > 1
UNION ALL
SELECT 'cdc_events', event_id, NULL, count(*), count(DISTINCT cdc_events)
FROM cdc_events GROUP BY event_id HAVING count(*) > 1
