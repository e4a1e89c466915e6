WITH seen AS (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY run_ts) AS turn FROM {{sightings}}
)
SELECT b.place_id, b.run_ts, a.run_ts AS previous_run_ts, a.neighborhood AS old_neighborhood,
       b.neighborhood AS new_neighborhood,
       a.lat IS DISTINCT FROM b.lat OR a.lng IS DISTINCT FROM b.lng AS moved,
       {{metres_from_a_to_b}} AS distance_m
FROM seen AS a JOIN seen AS b ON a.place_id = b.place_id AND a.turn + 1 = b.turn
WHERE moved OR a.neighborhood <> b.neighborhood
