WITH latest AS (
    SELECT DISTINCT seen.place_id, coalesce(seen.hours, [raw.hours]) AS entries
    FROM {{latest_sightings}} AS seen JOIN place_snapshots AS raw USING (observation_id)
    WHERE raw.hours <> ''
), entries AS (
    SELECT place_id, (generate_subscripts(entries, 1) - 1)::INT AS pos, unnest(entries) AS entry
    FROM latest
), parted AS (
    SELECT *, regexp_extract(
        regexp_replace(entry, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
        '(?s)^(.*?)(:[\s\v\x85\pZ]+|[\s\v\x85\pZ]{2,})(.*)$', ['day', 'gap', 'rest']) AS part
    FROM entries
)
SELECT place_id, pos, if(part.gap = '', entry, part.day) AS day_name, part.rest AS hours_text
FROM parted
