SELECT run_ts, place_id, photo_url AS photo_resource_name, ingested_at
FROM {{sightings}} WHERE photo_url <> ''
