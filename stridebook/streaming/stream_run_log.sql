SELECT athlete_id, activity_id, start_date_local::DATE AS date,
       distance / 1609.34e0 AS distance_miles, moving_time / 60 AS moving_time_minutes,
       if(distance_miles <= 0, 0, moving_time_minutes / distance_miles) AS minutes_per_mile
FROM sighted_activities WHERE type = 'Run' AND start_date_local IS NOT NULL
