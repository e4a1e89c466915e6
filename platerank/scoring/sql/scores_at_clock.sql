-- The score table at the time in the one-row table "clock".
WITH rated AS (
    SELECT place_id, name, rating, review_count, price_level, neighborhood, website, photo_url,
           address, all_types, hours, lat, lng, ingested_at,
           (FROM clock) AS as_of, 'infinity'::TIMESTAMP AS horizon
    FROM {{stg_restaurants}}
), logged AS {{stg_cdc_events}}
SELECT * EXCLUDE (as_of) FROM {{scored_places}}
