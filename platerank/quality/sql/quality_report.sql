WITH listed(model, check_name, names) AS (VALUES
    ('stg_restaurants', 'unique', 'place_id'),
    ('stg_restaurants', 'not_null', 'place_id name rating review_count neighborhood'),
    ('stg_cdc_events', 'unique', 'event_id'),
    ('stg_cdc_events', 'not_null', 'event_id place_id change_type detected_at'),
    ('stg_cdc_events', 'accepted_values', 'change_type'),
    ('mart_restaurant_scores', 'unique', 'place_id'),
    ('mart_restaurant_scores', 'not_null', 'place_id rating_score popularity_score velocity_score'),
    ('mart_restaurant_scores', 'not_null', 'hidden_gem_score newcomer_score')
), checks AS (
    SELECT model, unnest(split(names, ' ')) AS column_name, check_name FROM listed
), tallies AS (
    SELECT model, column_name, cell, count(*) AS copies FROM {{checked_cells}} GROUP BY ALL
)
SELECT model, column_name, check_name,
       CASE check_name WHEN 'not_null' THEN coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT
                       WHEN 'unique' THEN count(cell) FILTER (copies > 1)
                       ELSE count(*) FILTER (cell NOT IN ('INSERT', 'UPDATE'))
       END AS failures,
       failures = 0 AS passed
FROM checks LEFT JOIN tallies USING (model, column_name)
GROUP BY model, column_name, check_name
