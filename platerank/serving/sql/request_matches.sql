-- Every valid request with every place that passes its filters.
WITH scores AS {{restaurant_scores}}, members AS (
    FROM {{category_members}} UNION ALL SELECT NULL, rating_score, * FROM scores
), offers AS MATERIALIZED (
    SELECT category, score, place_id, lower(neighborhood) AS label,
           lower(to_json(all_types)) AS types_text, price_level
    FROM members
)
SELECT request_id, row_limit, place_id, score
FROM {{valid_requests}} AS request
JOIN offers ON request.category IS NOT DISTINCT FROM offers.category
WHERE (neighborhood IS NULL OR neighborhood = label)
  AND (price IS NULL OR try_cast(price AS BIGINT) = price_level)
  AND (cuisine IS NULL OR types_text LIKE '%' || cuisine || '%')
