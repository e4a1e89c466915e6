WITH scores AS {{restaurant_scores}}, slots AS (
    SELECT place_id, category FROM {{category_members}}
    WHERE neighborhood IS NOT NULL
    WINDOW board AS (PARTITION BY neighborhood, category ORDER BY score DESC, place_id)
    QUALIFY row_number() OVER board <= 5
)
SELECT place_id, neighborhood, ingested_at,
       (DATE '2024-07-07' - ingested_at::DATE)::INT AS days_unseen,
       count(category)::INT AS board_slots
FROM scores LEFT JOIN slots USING (place_id)
WHERE ingested_at < '2024-06-07'
GROUP BY ALL
