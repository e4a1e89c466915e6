SELECT run_ts, place_id, request_seq, response_id, pos, neighborhood FROM {{winning_occurrences}}
