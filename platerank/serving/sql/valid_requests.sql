SELECT DISTINCT request_id, requested_at,
       CASE WHEN category IN ('best_overall', 'hot_right_now', 'hidden_gem', 'new_spot')
            THEN category END AS category,
       nullif(lower(neighborhood), '') AS neighborhood, nullif(lower(cuisine), '') AS cuisine,
       nullif(price, '') AS price, coalesce(row_limit, 20) AS row_limit
FROM recommendation_requests
WHERE coalesce(row_limit, 0) >= 0 AND regexp_full_match(coalesce(price, ''), '(-?[0-9]+)?')
