WITH weeks AS (
    SELECT week_start, athlete_id, sum(distance_miles) AS run_miles,
           round(sum(distance), 3) AS total
    FROM runs WHERE distance > 0 GROUP BY ALL
)
SELECT week_start, athlete_id, run_miles,
       rank() OVER (PARTITION BY week_start ORDER BY total DESC) AS week_rank,
       count(*) OVER (PARTITION BY week_start) AS athlete_count,
       cume_dist() OVER (PARTITION BY week_start ORDER BY total) AS share_at_or_below
FROM weeks
