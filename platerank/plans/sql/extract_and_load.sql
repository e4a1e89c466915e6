SELECT * EXCLUDE (run_ts) FROM (FROM {{build_snapshot}} UNION ALL BY NAME FROM raw_restaurants)
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY run_ts DESC NULLS LAST) = 1
