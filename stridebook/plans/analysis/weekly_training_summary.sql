WITH run_weeks AS (
    SELECT athlete_id, week_start, count(*) AS run_count, sum(distance_miles) AS miles,
           max(distance_miles) AS longest_run_miles,
           sum(moving_time_minutes) FILTER (is_timed) / sum(distance_miles) FILTER (is_timed)
               AS pace
    FROM runs GROUP BY ALL
),
health_weeks AS (
    SELECT athlete_id, date_trunc('week', local_date)::DATE AS week_start,
           sum(distance) * 0.000621371e0 AS health_miles, avg(weight) * 0.00220462e0 AS weight_lbs
    FROM health_stats GROUP BY ALL
)
SELECT athlete_id, week_start, coalesce(run_count, 0) AS run_count, coalesce(miles, 0) AS run_miles,
       longest_run_miles, pace AS minutes_per_mile, coalesce(health_miles, 0) AS health_miles,
       weight_lbs,
       if(sum(miles) OVER four > 0, run_miles / (sum(miles) OVER four / 4), NULL) AS ramp
FROM run_weeks FULL JOIN health_weeks USING (athlete_id, week_start)
WINDOW four AS (
    PARTITION BY athlete_id ORDER BY week_start
    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
)
