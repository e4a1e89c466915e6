SELECT * REPLACE (md5({{tracked_image}}) AS hash)
FROM (
    FROM restaurant_hashes ANTI JOIN place_snapshots USING (place_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (observation_id, lat, lng, neighborhood, ingested_at)
             RENAME (run_ts AS last_seen)
    FROM {{latest_sightings}}
)
