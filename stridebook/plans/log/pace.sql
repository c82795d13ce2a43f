SELECT athlete_id, date, activity_id, distance, moving_time, minutes_per_mile FROM runs
