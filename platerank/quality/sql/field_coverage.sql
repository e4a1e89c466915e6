WITH counts AS (
    SELECT run_ts, count(*) AS places, count(COLUMNS(['rating', 'review_count', 'lat', 'lng'])),
           count(nullif(COLUMNS(['name', 'price_level', 'website', 'photo_url', 'address']), '')),
           count(nullif(COLUMNS(['types', 'hours']), []))
    FROM {{sightings}} GROUP BY run_ts
)
SELECT run_ts, field, places, filled, filled / places AS filled_share,
       lag(filled_share) OVER (PARTITION BY field ORDER BY run_ts) AS previous_share
FROM counts UNPIVOT (filled FOR field IN (COLUMNS(* EXCLUDE (run_ts, places))))
