WITH versions AS (
    FROM {{parsed_events}}
    WHERE change_type IN ('INSERT', 'UPDATE')
      AND place_id IS NOT NULL AND detected_at IS NOT NULL AND new IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place_id, detected_at ORDER BY event_id DESC) = 1
)
SELECT place_id, (row_number() OVER in_time)::INT AS version, detected_at AS valid_from,
       lead(detected_at) OVER in_time AS valid_to, event_id, new ->> 'name' AS name,
       new_rating AS rating, new_review_count AS review_count,
       new ->> 'price_level' AS price_level, new ->> 'website' AS website,
       new ->> 'address' AS address, from_json(new -> 'types', '["VARCHAR"]') AS types,
       from_json(new -> 'hours', '["VARCHAR"]') AS hours, new ->> 'photo_url' AS photo_url
FROM versions
WINDOW in_time AS (PARTITION BY place_id ORDER BY detected_at)
