WITH clock AS (SELECT TIMESTAMP '2024-07-07 12:00:00')
FROM {{scores_at_clock}}
