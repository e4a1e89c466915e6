WITH seen AS {{sightings}}, known AS (FROM restaurant_hashes WHERE false)
FROM {{events_of_sightings}}
