SELECT term, place_id
FROM raw_restaurants JOIN cuisine_terms ON lower(to_json(types)) LIKE '%' || lower(term) || '%'
WHERE rating IS NOT NULL AND term <> ''
