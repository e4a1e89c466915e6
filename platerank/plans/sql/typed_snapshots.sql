SELECT * EXCLUDE (run_ts) FROM {{parsed_observations}}
