SELECT * FROM distance_days
