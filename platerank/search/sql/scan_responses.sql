SELECT response_id, pos::INT AS pos,
       result ->> '$.id' AS place_id,
       result ->> '$.displayName.text' AS name,
       (result ->> '$.rating')::DOUBLE AS rating,
       (result ->> '$.userRatingCount')::BIGINT AS review_count,
       result ->> '$.priceLevel' AS price_level,
       result ->> '$.websiteUri' AS website,
       [photo ->> '$.name' FOR photo IN from_json(result -> '$.photos', '["JSON"]')] AS photos,
       result ->> '$.formattedAddress' AS address,
       from_json(result -> '$.types', '["VARCHAR"]') AS types,
       from_json(result -> '$.regularOpeningHours.weekdayDescriptions', '["VARCHAR"]') AS hours,
       (result ->> '$.location.latitude')::DOUBLE AS lat,
       (result ->> '$.location.longitude')::DOUBLE AS lng
FROM (
    SELECT response_id, unnest(results) AS result, generate_subscripts(results, 1) - 1 AS pos
    FROM {{judged_responses}}
)
