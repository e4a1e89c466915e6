WITH merged AS {{extract_and_load}}, extended AS {{refreshed_log}}
FROM (
    WITH raw_restaurants AS (FROM merged), cdc_events AS (FROM extended),
         clock AS (SELECT max(run_ts) FROM search_responses)
    FROM {{scores_at_clock}}
)
