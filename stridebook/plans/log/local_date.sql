SELECT 'weight_record_table' AS table_name, athlete_id, row_id,
       epoch_ms(local_date_time) AS local_time, local_date
FROM weighings
UNION ALL
SELECT 'distance_record_table', athlete_id, row_id, epoch_ms(local_date_time_start_time), local_date
FROM spans
UNION ALL
SELECT 'steps_record_table', athlete_id, row_id, epoch_ms(local_date_time_start_time), local_date
FROM step_spans
