SELECT neighborhood, ((weekday - 1 + hour // 24) % 7 + 1)::INT AS weekday,
       (hour % 24)::INT AS hour_of_day, count(DISTINCT place_id) AS open_places,
       first(place_id ORDER BY rating DESC, place_id) AS best_place_id, max(rating) AS best_rating
FROM raw_restaurants
JOIN {{opening_intervals}} USING (place_id)
JOIN range(48) AS clock(hour) ON open_minute <= hour * 60 AND hour * 60 < close_minute
WHERE rating IS NOT NULL AND neighborhood IS NOT NULL
GROUP BY 1, 2, 3
