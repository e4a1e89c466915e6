SELECT neighborhood, count(*) AS places, count(review_count) AS counted_places,
       sum(rating::DECIMAL(9, 4))::DOUBLE / count(*) AS avg_rating,
       sum(review_count)::DOUBLE / count(review_count) AS avg_review_count
FROM raw_restaurants WHERE rating IS NOT NULL GROUP BY ALL
