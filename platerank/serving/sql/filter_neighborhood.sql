FROM {{restaurant_scores}}
WHERE lower(neighborhood) = (
    SELECT lower(neighborhood) FROM {{neighborhood_stats}}
    WHERE neighborhood <> '' ORDER BY places DESC, neighborhood LIMIT 1
)
