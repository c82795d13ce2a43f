WITH records AS (
    SELECT 'weight_record_table' AS table_name, athlete_id, app_info_id, local_date,
           weight AS value, time IS NOT NULL AS time_ok
    FROM weighings
    UNION ALL
    SELECT 'distance_record_table', athlete_id, app_info_id, local_date, distance,
           start_time <= end_time
    FROM spans
    UNION ALL
    SELECT 'steps_record_table', athlete_id, app_info_id, local_date, step_count,
           start_time <= end_time
    FROM step_spans
),
checks AS (
    SELECT table_name, unnest(['no_local_time', 'no_value', 'negative_value', 'bad_time',
                               'unknown_athlete', 'unknown_app']) AS check_name
    FROM unnest(['weight_record_table', 'distance_record_table', 'steps_record_table'])
        AS names(table_name)
),
judged AS (
    SELECT table_name, check_name, athlete_id,
           CASE check_name
               WHEN 'no_local_time' THEN local_date IS NULL
               WHEN 'no_value' THEN value IS NULL
               WHEN 'negative_value' THEN value < 0
               WHEN 'bad_time' THEN time_ok IS NOT TRUE
               WHEN 'unknown_athlete' THEN athlete_id NOT IN (SELECT athlete_id FROM athletes)
               ELSE (app_info_id IN (SELECT app_info_id FROM source_apps)) IS NOT TRUE
           END AS fails
    FROM checks LEFT JOIN records USING (table_name)
)
SELECT table_name, check_name, count(athlete_id) FILTER (fails) AS failed_rows,
       count(athlete_id) AS total_rows, count(DISTINCT athlete_id) FILTER (fails) AS athlete_count
FROM judged GROUP BY ALL
