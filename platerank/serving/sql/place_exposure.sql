WITH shown AS (SELECT place_id, rank FROM {{recommendations}})
SELECT place_id, neighborhood, count(rank) AS times_shown,
       count(*) FILTER (rank = 1) AS times_first, sum(rank)::DOUBLE / count(rank) AS mean_rank,
       coalesce(count(rank) / (SELECT nullif(count(*), 0) FROM shown), 0) AS exposure_share
FROM {{stg_restaurants}} LEFT JOIN shown USING (place_id)
GROUP BY place_id, neighborhood
