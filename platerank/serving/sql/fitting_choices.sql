-- Each rated place under every choice of filters that it fits; null is no filter.
WITH places AS {{stg_restaurants}}, unfiltered AS (SELECT place_id, NULL FROM places)
FROM (SELECT place_id, nullif(lower(neighborhood), '') AS label FROM places UNION FROM unfiltered)
JOIN (SELECT place_id, term AS cuisine FROM {{cuisine_matches}} UNION FROM unfiltered)
    USING (place_id)
JOIN (SELECT place_id, price_level AS tier FROM places UNION FROM unfiltered) USING (place_id)
