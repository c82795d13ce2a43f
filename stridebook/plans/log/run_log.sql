SELECT athlete_id, date, activity_id, distance_miles_strava AS distance_miles,
       moving_time_minutes, minutes_per_mile
FROM log_runs WHERE recency <= 14
