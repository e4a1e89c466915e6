FROM {{parsed_observations}}
QUALIFY row_number() OVER (PARTITION BY run_ts, place_id ORDER BY observation_id) = 1
