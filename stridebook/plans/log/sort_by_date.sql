SELECT *,
       row_number() OVER (PARTITION BY athlete_id ORDER BY date, activity_id)::INT AS log_position
FROM limited_log ORDER BY athlete_id, log_position
