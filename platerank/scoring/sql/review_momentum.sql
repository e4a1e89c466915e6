WITH gains AS (
    SELECT place_id, sum(new_review_count - old_review_count)::BIGINT AS gain
    FROM {{stg_cdc_events}}
    WHERE change_type = 'UPDATE' AND detected_at >= '2024-06-07' GROUP BY ALL
)
SELECT place_id, neighborhood, review_count, coalesce(gain, 0) AS reviews_gained,
       CASE WHEN neighborhood IS NOT NULL
            THEN rank() OVER (PARTITION BY neighborhood ORDER BY reviews_gained DESC)
       END AS neighborhood_rank
FROM raw_restaurants LEFT JOIN gains USING (place_id)
WHERE rating IS NOT NULL
