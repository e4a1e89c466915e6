FROM {{flatten_places}}
QUALIFY row_number() OVER (PARTITION BY run_ts, place_id ORDER BY request_seq, response_id, pos) = 1
