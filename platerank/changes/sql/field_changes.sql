WITH updates AS (
    SELECT DISTINCT * FROM {{parsed_events}}
    WHERE change_type = 'UPDATE' AND old IS NOT NULL AND new IS NOT NULL
), texts AS (
    SELECT *, old ->> field AS was, new ->> field AS now
    FROM updates, unnest(['name', 'price_level', 'website', 'address', 'photo_url']) AS f(field)
), lists AS (
    SELECT *, from_json(old -> field, '["VARCHAR"]') AS was,
           from_json(new -> field, '["VARCHAR"]') AS now
    FROM updates, unnest(['types', 'hours']) AS f(field)
), numbers AS (
    SELECT *, 'rating' AS field, old_rating AS was, new_rating AS now FROM updates
    UNION ALL
    SELECT *, 'review_count', old_review_count, new_review_count FROM updates
)
SELECT event_id, field, place_id, detected_at, was AS old_text, now AS new_text,
       NULL::DOUBLE AS old_number, NULL::DOUBLE AS new_number
FROM texts WHERE was IS DISTINCT FROM now
UNION ALL
SELECT event_id, field, place_id, detected_at, if(was = [], '', array_to_string(was, '|')),
       if(now = [], '', array_to_string(now, '|')), NULL, NULL
FROM lists WHERE was IS DISTINCT FROM now
UNION ALL
SELECT event_id, field, place_id, detected_at, NULL, NULL, was, now
FROM numbers WHERE was IS DISTINCT FROM now
