WITH answers AS (
    SELECT request_id, list(place_id ORDER BY rank) AS place_ids
    FROM {{recommendations}} GROUP BY ALL
), valid AS {{valid_requests}}
SELECT request_id, 'ok' AS status, coalesce(place_ids, []) AS place_ids
FROM valid LEFT JOIN answers USING (request_id)
UNION
SELECT request_id, 'rejected', NULL FROM recommendation_requests ANTI JOIN valid USING (request_id)
