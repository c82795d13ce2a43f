SELECT athlete_id, date, activity_id, distance, distance_miles FROM runs
