WITH seen AS {{sightings}}, known AS (FROM restaurant_hashes)
FROM {{events_of_sightings}}
