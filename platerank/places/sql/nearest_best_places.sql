WITH scores AS {{restaurant_scores}}, pairs AS (
    SELECT a.place_id, b.place_id AS best_place_id, {{metres_from_a_to_b}} AS distance_m
    FROM scores AS a JOIN scores AS b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
    WHERE b.is_best_overall AND a.place_id <> b.place_id
)
SELECT place_id,
       (row_number() OVER (PARTITION BY place_id ORDER BY distance_m, best_place_id))::INT AS rank,
       best_place_id, distance_m
FROM pairs WHERE distance_m <= 2000
QUALIFY rank <= 5
