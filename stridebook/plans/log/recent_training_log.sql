SELECT athlete_id, date, activity_id, weight_lbs, distance_miles_hc, distance_miles_7d_sum,
       distance_miles_strava, moving_time_minutes, minutes_per_mile
FROM log_days FULL JOIN (FROM log_runs WHERE recency <= 30) USING (athlete_id, date)
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY date DESC, activity_id DESC) <= 14
