FROM {{sightings}} QUALIFY run_ts = max(run_ts) OVER (PARTITION BY place_id)
