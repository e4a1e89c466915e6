-- The events that the table "seen" gives, starting from the table "known".
WITH imaged AS (
    SELECT place_id, run_ts, {{tracked_image}} AS image FROM seen
), compared AS (
    SELECT imaged.*,
           coalesce(lag(image) OVER (PARTITION BY place_id ORDER BY run_ts), stored) AS earlier
    FROM imaged
    LEFT JOIN (SELECT place_id, {{tracked_image}} AS stored FROM known) USING (place_id)
)
SELECT md5(run_ts || '|' || place_id) AS event_id, place_id,
       if(earlier IS NULL, 'INSERT', 'UPDATE') AS change_type,
       earlier AS old_value, image AS new_value, run_ts AS detected_at,
       (earlier ->> 'rating')::DOUBLE AS old_rating, (image ->> 'rating')::DOUBLE AS new_rating,
       (earlier ->> 'review_count')::BIGINT AS old_review_count,
       (image ->> 'review_count')::BIGINT AS new_review_count
FROM compared
WHERE earlier IS DISTINCT FROM image
