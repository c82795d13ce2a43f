SELECT athlete_id, recency, activity_id, start_date, type, distance, moving_time
FROM listed_activities WHERE recency <= 30
