SELECT * FROM weight_days FULL JOIN distance_days USING (athlete_id, local_date)
