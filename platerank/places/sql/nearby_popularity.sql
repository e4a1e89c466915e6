WITH located AS (FROM raw_restaurants WHERE rating + lat + lng IS NOT NULL)
SELECT a.place_id, count(*) AS nearby_places,
       sum(b.review_count)::DOUBLE / count(b.review_count) AS avg_review_count,
       CASE WHEN a.review_count IS NOT NULL AND avg_review_count > 0
            THEN least(5 * a.review_count::DOUBLE / avg_review_count, 10) END AS nearby_popularity
FROM located AS a JOIN located AS b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
WHERE {{metres_from_a_to_b}} <= 1000
GROUP BY a.place_id, a.review_count
