SELECT *, weight * 0.00220462e0 AS weight_lbs FROM weight_days
