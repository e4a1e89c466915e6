SELECT row_number() OVER (ORDER BY area_id, type_id) - 1 AS request_seq,
       area_id, type_id, neighborhood, included_type,
       'food in ' || neighborhood AS text_query, 20 AS max_result_count
FROM search_areas, search_types
