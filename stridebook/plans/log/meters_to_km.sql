SELECT *, distance / 1000 AS distance_km FROM distance_days
