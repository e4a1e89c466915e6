SELECT * EXCLUDE (response_id, pos, request_seq, area_id, included_type), run_ts AS ingested_at
FROM {{winning_occurrences}}
