SELECT athlete_id, local_date, distance_miles, distance_miles_7d_sum FROM health_stats
