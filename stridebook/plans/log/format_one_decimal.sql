SELECT athlete_id, local_date,
       coalesce(printf('%.1f', weight_lbs), 'NaN') AS weight_lbs,
       coalesce(printf('%.1f', distance_miles), 'NaN') AS distance_miles,
       coalesce(printf('%.1f', distance_miles_7d_sum), 'NaN') AS distance_miles_7d_sum
FROM health_stats
