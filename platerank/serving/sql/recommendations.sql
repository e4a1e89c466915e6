FROM (
    SELECT request_id,
           (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, place_id))::INT AS rank,
           place_id
    FROM {{request_matches}}
    QUALIFY rank <= row_limit
)
JOIN {{project_recommendation}} USING (place_id)
