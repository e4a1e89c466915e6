SELECT place_id, name, rating, review_count, address, lat, lng, neighborhood, website, photo_url,
       ingested_at, price_tier AS price_level, types AS all_types, hours
FROM raw_restaurants JOIN {{price_tier}} USING (place_id)
WHERE rating IS NOT NULL
