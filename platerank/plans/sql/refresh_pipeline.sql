-- No check depends on the time of scoring.
WITH merged AS {{extract_and_load}}, extended AS {{refreshed_log}}
FROM (
    WITH raw_restaurants AS (FROM merged), cdc_events AS (FROM extended)
    FROM {{quality_report}}
)
