SELECT nullif(category, '') AS category, nullif(lower(neighborhood), '') AS neighborhood,
       nullif(lower(cuisine), '') AS cuisine, nullif(price, '') AS price,
       count(*) AS approx_requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM (SELECT DISTINCT * FROM recommendation_requests)
GROUP BY 1, 2, 3, 4
QUALIFY approx_requests >= 0.005 * total_requests
