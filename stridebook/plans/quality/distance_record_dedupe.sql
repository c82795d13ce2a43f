SELECT athlete_id, row_id, app_info_id, start_time, end_time, local_date_time_start_time, distance,
       count(*) OVER same AS copies
FROM spans
WINDOW same AS (
    PARTITION BY athlete_id, app_info_id, start_time, end_time, distance,
                 if(start_time IS NULL OR end_time IS NULL, row_id, NULL)
)
QUALIFY row_number() OVER (same ORDER BY last_modified_time DESC NULLS LAST, row_id DESC) = 1
