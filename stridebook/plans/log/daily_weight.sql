SELECT * FROM weight_days
