SELECT athlete_id, local_date, distance_km, distance_km_7d_sum FROM health_stats
