SELECT athlete_id, activity_id, start_date, type FROM listed_activities
