WITH rated AS (
    SELECT as_of, place_id, neighborhood, history.rating, history.review_count, as_of AS horizon
    FROM generate_series(TIMESTAMP '2023-08-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH)
        AS months(as_of)
    JOIN {{place_history}} AS history
        ON valid_from <= as_of AND as_of < coalesce(valid_to, 'infinity')
    LEFT JOIN raw_restaurants USING (place_id)
    WHERE history.rating IS NOT NULL
), logged AS {{stg_cdc_events}}
SELECT * EXCLUDE (first_seen_at) FROM {{scored_places}}
