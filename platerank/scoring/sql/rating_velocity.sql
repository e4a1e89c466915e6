SELECT place_id, count(*) AS updates,
       sum(new_rating::DECIMAL(9, 4) - old_rating::DECIMAL(9, 4))::DOUBLE AS net_change
FROM {{recent_rating_updates}} GROUP BY ALL
