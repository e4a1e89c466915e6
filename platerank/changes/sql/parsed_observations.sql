-- Observations whose types and hours are arrays, or null unless they are JSON arrays of strings.
WITH documents AS (
    SELECT * REPLACE (CASE WHEN json_valid(types) THEN types::JSON END AS types,
                      CASE WHEN json_valid(hours) THEN hours::JSON END AS hours)
    FROM place_snapshots
)
SELECT * REPLACE (
    CASE WHEN json_type(types) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(types, '$[*]'))
         THEN types ->> '$[*]' END AS types,
    CASE WHEN json_type(hours) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(hours, '$[*]'))
         THEN hours ->> '$[*]' END AS hours)
FROM documents
