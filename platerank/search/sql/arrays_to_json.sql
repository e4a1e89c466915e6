SELECT run_ts, place_id, to_json(types)::VARCHAR AS types, to_json(hours)::VARCHAR AS hours
FROM {{build_snapshot}}
