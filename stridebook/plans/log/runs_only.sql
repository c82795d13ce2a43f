SELECT athlete_id, date, activity_id, distance, moving_time FROM runs
