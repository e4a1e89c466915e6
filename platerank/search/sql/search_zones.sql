WITH RECURSIVE found AS (
    SELECT DISTINCT neighborhood, place_id FROM {{flatten_places}}
), links AS (
    SELECT DISTINCT a.neighborhood AS a, b.neighborhood AS b
    FROM found AS a JOIN found AS b USING (place_id)
), reachable(neighborhood, other) AS (
    SELECT DISTINCT neighborhood, neighborhood FROM search_responses
    UNION
    SELECT neighborhood, b FROM reachable JOIN links ON other = a
), zoned AS (
    SELECT neighborhood, min(other) AS zone_id FROM reachable GROUP BY ALL
), zones AS (
    SELECT zone_id, count(DISTINCT neighborhood) AS zone_neighborhoods,
           count(DISTINCT place_id) AS zone_places
    FROM zoned LEFT JOIN found USING (neighborhood) GROUP BY ALL
)
FROM zoned JOIN zones USING (zone_id)
