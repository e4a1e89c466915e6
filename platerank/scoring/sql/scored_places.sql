-- The rows of "rated" with their scores at their own as_of, from the staged events in "logged".
-- An event counts for a row unless it is later than the row's horizon.
WITH activity AS (
    SELECT place_id, as_of,
           sum(new_rating::DECIMAL(9, 4) - old_rating::DECIMAL(9, 4))
               FILTER (change_type = 'UPDATE' AND detected_at >= as_of::DATE - 30) AS v,
           min(detected_at) FILTER (change_type = 'INSERT') AS first_seen_at
    FROM rated JOIN logged USING (place_id)
    WHERE detected_at <= horizon
    GROUP BY ALL
), terms AS (
    SELECT *, rating::DECIMAL(9, 4) AS r, review_count::HUGEINT AS n,
           CASE WHEN n > 0 THEN (r::DOUBLE / log10(n + 1))::DECIMAL(18, 13) END AS g
    FROM rated LEFT JOIN activity USING (place_id, as_of)
), peers AS (
    SELECT as_of, neighborhood, sum(r) AS sum_r, count(r) AS count_r, sum(n) AS sum_n,
           count(n) AS count_n
    FROM terms GROUP BY ALL
)
SELECT terms.* EXCLUDE (horizon, r, n, g, v, first_seen_at),
       round(r + r, 2)::DOUBLE AS rating_score,
       CASE WHEN n IS NOT NULL AND sum_n > 0
            THEN least((5000 * n * count_n // sum_n + 5) // 10, 1000)::DOUBLE / 100
       END AS popularity_score,
       coalesce(round(v + v, 2), 0)::DOUBLE AS velocity_score,
       round(g, 2)::DOUBLE AS hidden_gem_score,
       coalesce(r * count_r >= sum_r AND first_seen_at >= as_of::DATE - 180, false)::INT
           AS newcomer_score,
       coalesce(r >= 4 AND n * count_n >= sum_n, false) AS is_best_overall,
       coalesce(v > 0, false) AS is_hot_right_now,
       coalesce(g >= 1.8 AND n >= 30, false) AS is_hidden_gem,
       coalesce(r * count_r >= sum_r AND first_seen_at >= as_of - INTERVAL 180 DAY, false)
           AS is_new_spot,
       first_seen_at
FROM terms LEFT JOIN peers USING (as_of, neighborhood)
