SELECT run_ts, place_id, types, hours FROM {{sightings}}
