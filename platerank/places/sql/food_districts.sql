WITH RECURSIVE located AS (
    FROM raw_restaurants WHERE lat + lng IS NOT NULL
), close AS (
    SELECT a.place_id AS here, b.place_id AS there
    FROM located AS a JOIN located AS b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
    WHERE {{metres_from_a_to_b}} <= 150
), core AS (
    SELECT here AS place_id FROM close GROUP BY ALL HAVING count(*) >= 5
), to_core AS (
    FROM close WHERE there IN (FROM core)
), reachable(place_id, other) AS (
    FROM to_core
    UNION
    SELECT place_id, there FROM reachable JOIN to_core ON other = here
), assigned AS (
    SELECT place_id, min(other) AS district_id FROM reachable GROUP BY ALL
)
SELECT place_id,
       CASE WHEN place_id IN (FROM core) THEN 'core'
            WHEN district_id IS NOT NULL THEN 'border' ELSE 'isolated' END AS role,
       district_id, nullif(count(district_id) OVER (PARTITION BY district_id), 0) AS district_size
FROM located LEFT JOIN assigned USING (place_id)
