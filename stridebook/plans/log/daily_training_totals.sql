WITH run_days AS (
    SELECT athlete_id, date, count(*) AS run_count, sum(distance_miles) AS miles,
           sum(moving_time_minutes) AS minutes,
           sum(moving_time_minutes) FILTER (is_timed) / sum(distance_miles) FILTER (is_timed)
               AS pace
    FROM runs GROUP BY ALL
)
SELECT athlete_id, date, weight_lbs, distance_miles_hc, coalesce(run_count, 0) AS run_count,
       miles AS distance_miles_strava, minutes AS moving_time_minutes, pace AS minutes_per_mile
FROM log_days FULL JOIN run_days USING (athlete_id, date)
