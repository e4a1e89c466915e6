WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY neighborhood) AS places
    FROM (SELECT DISTINCT neighborhood, place_id FROM {{flatten_places}})
)
SELECT a.neighborhood AS neighborhood_a, b.neighborhood AS neighborhood_b,
       a.places AS places_a, b.places AS places_b, count(*) AS shared_places,
       count(*) / (a.places + b.places - count(*)) AS overlap
FROM found AS a JOIN found AS b ON a.place_id = b.place_id AND a.neighborhood < b.neighborhood
GROUP BY 1, 2, 3, 4
