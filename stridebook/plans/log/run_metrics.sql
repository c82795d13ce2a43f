SELECT athlete_id, date, activity_id, distance_miles, moving_time_minutes, minutes_per_mile
FROM runs
