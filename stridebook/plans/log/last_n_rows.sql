SELECT athlete_id, local_date, weight_lbs, distance_miles, distance_miles_7d_sum FROM health_stats
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY local_date DESC) <= 14
