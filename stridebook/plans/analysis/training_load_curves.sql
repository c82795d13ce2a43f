WITH loads AS (
    SELECT athlete_id, date AS run_day, sum(moving_time_minutes) AS minutes
    FROM runs WHERE moving_time > 0 GROUP BY ALL
),
calendar AS (
    SELECT athlete_id,
           unnest(generate_series(min(run_day), max(run_day), INTERVAL 1 DAY))::DATE AS date
    FROM loads GROUP BY athlete_id
)
SELECT athlete_id, date, sum(if(run_day = date, minutes, 0)) AS load_minutes,
       sum(minutes / 42 * pow(41 / 42, date - run_day)) AS chronic_load,
       sum(minutes / 7 * pow(6 / 7, date - run_day)) AS acute_load,
       acute_load / nullif(chronic_load, 0) AS load_ratio
FROM calendar JOIN loads USING (athlete_id) WHERE run_day <= date GROUP BY athlete_id, date
