WITH scores AS (FROM {{score_history}} WHERE neighborhood IS NOT NULL), boards AS (
    SELECT as_of, neighborhood, category, place_id, (row_number() OVER board)::INT AS rank
    FROM {{category_members}}
    WINDOW board AS (PARTITION BY as_of, neighborhood, category ORDER BY score DESC, place_id)
    QUALIFY rank <= 5
), earlier AS (
    SELECT as_of + INTERVAL 1 MONTH AS as_of, neighborhood, category, place_id,
           rank AS previous_rank
    FROM boards
)
SELECT *, CASE sign(rank - previous_rank) WHEN -1 THEN 'up' WHEN 0 THEN 'same' WHEN 1 THEN 'down'
               ELSE if(rank IS NULL, 'left', 'entered') END AS movement
FROM boards FULL JOIN earlier USING (as_of, neighborhood, category, place_id)
WHERE as_of BETWEEN '2023-09-01' AND '2024-07-01'
