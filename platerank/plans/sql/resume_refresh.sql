WITH seen AS {{build_snapshot}}, known AS (FROM restaurant_hashes)
FROM {{events_of_sightings}}
