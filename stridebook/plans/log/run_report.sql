SELECT athlete_id, activity_id, date,
       coalesce(printf('%.1f', distance_miles), 'NaN') AS distance_miles,
       coalesce(printf('%.1f', moving_time_minutes), 'NaN') AS moving_time_minutes,
       coalesce(printf('%.1f', minutes_per_mile), 'NaN') AS minutes_per_mile
FROM runs
