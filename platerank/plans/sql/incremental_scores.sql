WITH earlier AS (SELECT COLUMNS('^place_id$|_score$|^is_') FROM {{restaurant_scores}}),
     later AS (SELECT COLUMNS('^place_id$|_score$|^is_') FROM {{weekly_refresh}})
SELECT coalesce(later.place_id, earlier.place_id) AS place_id,
       CASE WHEN earlier.place_id IS NULL THEN 'insert'
            WHEN later.place_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       later.* EXCLUDE (place_id)
FROM earlier FULL JOIN later ON earlier.place_id = later.place_id
WHERE earlier IS DISTINCT FROM later
