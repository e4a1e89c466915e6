SELECT place_id, name, coalesce(repeat('$', price_level), 'N/A') AS price_label,
       concat_ws(' · ', rating, review_count || ' reviews', price_label) AS summary,
       concat_ws(' · ', nullif(neighborhood, ''), nullif(address, '')) AS location,
       nullif(website, '') AS website,
       'https://photos.example/v1/' || nullif(photo_url, '') || '/media?maxHeightPx=400'
           AS photo_link,
       list_where(['Best Overall', 'Hot Right Now', 'Hidden Gem', 'New Spot'],
                  [is_best_overall, is_hot_right_now, is_hidden_gem, is_new_spot]) AS badges,
       least(rating_score / 10, 1) AS rating_fraction,
       least(coalesce(popularity_score / 10, 0), 1) AS popularity_fraction,
       least(coalesce(hidden_gem_score / 10, 0), 1) AS hidden_gem_fraction
FROM {{restaurant_scores}}
