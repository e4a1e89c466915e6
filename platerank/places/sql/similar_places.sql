WITH rated AS (
    SELECT place_id, neighborhood, rating, list_distinct(types) AS kinds
    FROM raw_restaurants WHERE rating IS NOT NULL
), pairs AS (
    SELECT a.place_id, b.place_id AS similar_place_id, b.rating,
           len(list_intersect(a.kinds, b.kinds)) / list_unique(a.kinds || b.kinds) AS similarity
    FROM rated AS a JOIN rated AS b USING (neighborhood)
    WHERE a.place_id <> b.place_id AND list_has_any(a.kinds, b.kinds)
)
SELECT place_id, (row_number() OVER best_first)::INT AS rank, similar_place_id, similarity
FROM pairs
WINDOW best_first AS (PARTITION BY place_id ORDER BY similarity DESC, rating DESC, similar_place_id)
QUALIFY rank <= 5
