SELECT response_id, pos, run_ts, request_seq, area_id, included_type, place_id,
       coalesce(name, '') AS name, rating, review_count, price_level,
       coalesce(website, '') AS website, coalesce(photos[1], '') AS photo_url,
       coalesce(address, '') AS address, coalesce(types, []) AS types,
       coalesce(hours, []) AS hours, lat, lng, neighborhood
FROM {{scan_responses}}
JOIN (SELECT DISTINCT * EXCLUDE (body) FROM search_responses) USING (response_id)
WHERE place_id <> ''
