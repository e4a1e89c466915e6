SELECT * EXCLUDE (run_ts) FROM (FROM {{photo_rows}} UNION ALL BY NAME FROM raw_restaurant_photos)
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY run_ts DESC NULLS LAST) = 1
