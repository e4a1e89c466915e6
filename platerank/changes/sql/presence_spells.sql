WITH present AS (
    SELECT DISTINCT place_id, run_ts, dense_rank() OVER (ORDER BY run_ts) AS run
    FROM place_snapshots
), marked AS (
    SELECT *, run - 1 IS DISTINCT FROM lag(run) OVER (PARTITION BY place_id ORDER BY run) AS begins
    FROM present
), spells AS (
    SELECT place_id, spell::INT AS spell, min(run_ts) AS first_run, max(run_ts) AS last_run,
           count(*)::INT AS runs, max(run) AS ends,
           lead(min(run)) OVER (PARTITION BY place_id ORDER BY spell) AS returns
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY place_id ORDER BY run) AS spell FROM marked)
    GROUP BY place_id, spell
)
SELECT * EXCLUDE (ends, returns),
       (coalesce(returns - 1, (SELECT max(run) FROM present)) - ends)::INT AS runs_missed_after,
       returns IS NOT NULL AS came_back
FROM spells
