SELECT * EXCLUDE (observation_id, run_ts) FROM {{latest_sightings}}
UNION ALL BY NAME
FROM raw_restaurants ANTI JOIN place_snapshots USING (place_id)
