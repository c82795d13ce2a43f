WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, epoch_ms(last_modified_time))
                  - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM spans WHERE last_modified_time IS NOT NULL
)
SELECT window_start, app_info_id, app_name, count(*) AS record_count,
       count(*) FILTER (last_modified_time - end_time > 86400000) AS late_count,
       count(*) FILTER (local_date_time_start_time IS NULL) AS undated_count
FROM windowed LEFT JOIN source_apps USING (app_info_id) GROUP BY ALL
