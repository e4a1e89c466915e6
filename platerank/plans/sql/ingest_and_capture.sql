WITH snapshots AS {{build_snapshot}}, events AS {{resume_refresh}}, runs AS (
    SELECT run_ts AS run, count(*) AS responses, count(reason) AS failed_responses
    FROM {{judged_responses}} GROUP BY ALL
)
SELECT run AS run_ts, responses, failed_responses,
       (SELECT count(*) FROM snapshots WHERE run_ts = run) AS places,
       (SELECT count(*) FROM snapshots WHERE run_ts = run AND photo_url <> '') AS photos,
       (SELECT count(*) FROM events WHERE detected_at = run AND change_type = 'INSERT') AS inserts,
       (SELECT count(*) FROM events WHERE detected_at = run AND change_type = 'UPDATE') AS updates,
       (SELECT count(*) FROM snapshots WHERE run_ts = run)
           - (SELECT count(*) FROM events WHERE detected_at = run) AS unchanged,
       (SELECT count(DISTINCT place_id) FROM (FROM snapshots UNION ALL BY NAME FROM raw_restaurants)
        WHERE run_ts IS NULL OR run_ts <= run) AS place_rows,
       (SELECT count(DISTINCT place_id)
        FROM (FROM snapshots UNION ALL BY NAME FROM raw_restaurant_photos)
        WHERE run_ts IS NULL OR (run_ts <= run AND photo_url <> '')) AS photo_rows,
       (SELECT count(DISTINCT place_id)
        FROM (FROM snapshots UNION ALL BY NAME FROM restaurant_hashes)
        WHERE run_ts IS NULL OR run_ts <= run) AS state_rows
FROM runs
