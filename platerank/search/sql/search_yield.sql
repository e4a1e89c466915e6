WITH planned AS (
    SELECT run_ts, area_id, type_id, included_type
    FROM (SELECT DISTINCT run_ts FROM search_responses), search_areas, search_types
), answered AS (
    SELECT run_ts, area_id, included_type, count(results) AS good, max(len(results)) AS fullest
    FROM {{judged_responses}} GROUP BY ALL
), returned AS (
    SELECT run_ts, area_id, included_type, count(DISTINCT place_id) AS places
    FROM {{flatten_places}} GROUP BY ALL
), won AS (
    SELECT run_ts, area_id, included_type, count(*) AS places
    FROM {{winning_occurrences}} GROUP BY ALL
)
SELECT run_ts, area_id, type_id,
       CASE WHEN good IS NULL THEN 'missing' WHEN good = 0 THEN 'failed' ELSE 'ok' END AS status,
       coalesce(returned.places, 0) AS places_returned,
       coalesce(won.places, 0) AS places_won,
       coalesce(fullest >= 20, false) AS at_cap
FROM planned
LEFT JOIN answered USING (run_ts, area_id, included_type)
LEFT JOIN returned USING (run_ts, area_id, included_type)
LEFT JOIN won USING (run_ts, area_id, included_type)
