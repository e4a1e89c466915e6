SELECT category, neighborhood, cuisine, price, count(*) AS requests,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM {{valid_requests}} ANTI JOIN {{request_matches}} USING (request_id)
GROUP BY ALL
