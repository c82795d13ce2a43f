SELECT athlete_id, date, activity_id, moving_time, moving_time_minutes FROM runs
