SELECT athlete_id, row_id, epoch_ms(last_modified_time) AS last_modified_time,
       epoch_ms(start_time) AS start_time, epoch_ms(end_time) AS end_time,
       epoch_ms(local_date_time_start_time) AS local_date_time_start_time,
       epoch_ms(local_date_time_end_time) AS local_date_time_end_time, distance, app_info_id
FROM spans
