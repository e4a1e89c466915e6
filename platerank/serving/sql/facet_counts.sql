SELECT label AS neighborhood, cuisine, tier AS price_level, count(*) AS places,
       count(*) FILTER (is_best_overall) AS best_overall,
       count(*) FILTER (is_hot_right_now) AS hot_right_now,
       count(*) FILTER (is_hidden_gem) AS hidden_gem,
       count(*) FILTER (is_new_spot) AS new_spot, avg(rating) AS avg_rating
FROM {{restaurant_scores}} JOIN {{fitting_choices}} USING (place_id)
GROUP BY label, cuisine, tier
