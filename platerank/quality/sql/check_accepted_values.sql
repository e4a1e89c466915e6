SELECT 'cdc_events' AS table_name, 'change_type' AS column_name, change_type AS bad_value,
       count(*) AS failing_rows
FROM cdc_events WHERE change_type NOT IN ('INSERT', 'UPDATE') GROUP BY ALL
UNION ALL
SELECT 'raw_restaurants', 'price_level', price_level, count(*)
FROM {{price_tier}} WHERE price_tier IS NULL AND price_level IS NOT NULL GROUP BY ALL
