-- Every value of the 15 checked columns, as text, with the key of its row.
WITH places AS (
    SELECT place_id AS row_key, place_id, name, rating, review_count, neighborhood
    FROM {{stg_restaurants}}
), events AS (
    SELECT event_id AS row_key, event_id, place_id, change_type, detected_at FROM {{stg_cdc_events}}
), scores AS (
    SELECT place_id AS row_key, place_id, COLUMNS('_score$') FROM {{restaurant_scores}}
)
SELECT 'stg_restaurants' AS model, * FROM (SELECT COLUMNS(*)::VARCHAR FROM places)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'stg_cdc_events', * FROM (SELECT COLUMNS(*)::VARCHAR FROM events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'mart_restaurant_scores', * FROM (SELECT COLUMNS(*)::VARCHAR FROM scores)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
