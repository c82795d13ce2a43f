SELECT *, distance * 0.000621371e0 AS distance_miles FROM distance_days
