SELECT *, min(observation_id) OVER (PARTITION BY fingerprint) AS first_equal_id
FROM (
    SELECT DISTINCT observation_id, place_id, md5({{tracked_image}}) AS fingerprint
    FROM {{parsed_observations}}
)
