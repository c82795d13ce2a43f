-- Table expressions that every job's SQL may use. Those it does not name cost nothing.
-- NaN is found by its spelling: DuckDB answers isnan() from Parquet statistics, which omit NaN.
WITH weighings AS (
    SELECT * REPLACE (if(weight::VARCHAR LIKE '%nan', NULL, weight) AS weight),
           try(epoch_ms(local_date_time))::DATE AS local_date
    FROM weight_record_table
),
spans AS (
    SELECT * REPLACE (if(distance::VARCHAR LIKE '%nan', NULL, distance) AS distance),
           try(epoch_ms(local_date_time_start_time))::DATE AS local_date
    FROM distance_record_table
),
step_spans AS (
    SELECT *, try(epoch_ms(local_date_time_start_time))::DATE AS local_date FROM steps_record_table
),
weight_days AS (
    SELECT athlete_id, local_date, avg(weight) AS weight
    FROM weighings WHERE local_date IS NOT NULL GROUP BY ALL
),
distance_days AS (
    SELECT athlete_id, local_date, coalesce(sum(distance), 0) AS distance
    FROM spans WHERE local_date IS NOT NULL GROUP BY ALL
),
health_stats AS (
    SELECT athlete_id, local_date, weight, distance,
           weight * 0.00220462e0 AS weight_lbs,
           distance * 0.000621371e0 AS distance_miles,
           if(count(distance) OVER seven = 7, sum(distance_miles) OVER seven, NULL)
               AS distance_miles_7d_sum,
           distance / 1000 AS distance_km,
           if(count(distance) OVER seven = 7, sum(distance_km) OVER seven, NULL)
               AS distance_km_7d_sum
    FROM weight_days FULL JOIN distance_days USING (athlete_id, local_date)
    WINDOW seven AS (PARTITION BY athlete_id ORDER BY local_date ROWS 6 PRECEDING)
),
fetches AS (
    SELECT DISTINCT * REPLACE (if(distance::VARCHAR LIKE '%nan', NULL, distance) AS distance)
    FROM activities
),
current_activities AS (
    SELECT * FROM fetches
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1
),
listed_activities AS (
    SELECT *, row_number() OVER (
               PARTITION BY athlete_id ORDER BY start_date DESC, activity_id DESC
           )::INT AS recency
    FROM current_activities WHERE start_date < TIMESTAMP '2025-04-01'
),
runs AS (
    SELECT *, start_date_local::DATE AS date,
           date_trunc('week', start_date_local)::DATE AS week_start,
           distance / 1609.34e0 AS distance_miles,
           moving_time / 60 AS moving_time_minutes,
           if(distance_miles <= 0, 0, moving_time_minutes / distance_miles) AS minutes_per_mile,
           distance > 0 AND moving_time > 0 AS is_timed
    FROM current_activities WHERE type = 'Run' AND start_date_local IS NOT NULL
),
log_days AS (
    SELECT athlete_id, local_date AS date, weight_lbs, distance_miles AS distance_miles_hc,
           distance_miles_7d_sum
    FROM health_stats
),
log_runs AS (
    SELECT runs.athlete_id, date, activity_id, distance_miles AS distance_miles_strava,
           moving_time_minutes, minutes_per_mile, recency
    FROM runs LEFT JOIN listed_activities USING (activity_id)
),
limited_log AS (
    SELECT athlete_id, date, activity_id, weight_lbs, distance_miles_hc, distance_miles_7d_sum,
           distance_miles_strava, moving_time_minutes, minutes_per_mile
    FROM log_days FULL JOIN (FROM log_runs WHERE recency <= 100) USING (athlete_id, date)
),
unlimited_log AS (
    SELECT athlete_id, date, activity_id, weight_lbs, distance_miles_hc, distance_miles_7d_sum,
           distance_miles_strava, moving_time_minutes, minutes_per_mile
    FROM log_days FULL JOIN log_runs USING (athlete_id, date)
),
exported_log AS (
    SELECT date::VARCHAR AS date, athlete_id,
           row_number() OVER (PARTITION BY athlete_id ORDER BY date, activity_id)::INT
               AS log_position,
           * EXCLUDE (athlete_id, date, activity_id)
    FROM limited_log WHERE date >= DATE '2025-01-01'
),
log_sheets AS (
    SELECT athlete_id, file_id FROM drive_files
    WHERE file_name = 'Automated training log'
      AND mime_type = 'application/vnd.google-apps.spreadsheet'
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id ORDER BY modified_time DESC, file_id DESC
    ) = 1
),
sessions AS (
    WITH marked AS (
        SELECT *, start_time - 600000 > max(end_time) OVER (
                   PARTITION BY athlete_id ORDER BY start_time, row_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) AS opens
        FROM spans WHERE start_time <= end_time
    ),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (
                   PARTITION BY athlete_id ORDER BY start_time, row_id
               ) AS session_no
        FROM marked
    )
    SELECT athlete_id, epoch_ms(min(start_time)) AS session_start,
           epoch_ms(max(end_time)) AS session_end, count(*) AS span_count,
           coalesce(sum(distance), 0) AS distance
    FROM numbered GROUP BY athlete_id, session_no
),
responses AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(response_body) THEN
                  if(json_type(response_body) = 'ARRAY', json_extract(response_body, '$[*]'), NULL)
              END AS items
    FROM (SELECT DISTINCT * FROM activity_pages)
),
sighted_activities AS (
    WITH listed AS (
        SELECT athlete_id, fetched_at, page_id, unnest(items) AS item,
               generate_subscripts(items, 1) AS place
        FROM responses
    )
    SELECT athlete_id, (item ->> 'id')::BIGINT AS activity_id,
           try_strptime(item ->> 'start_date', ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%SZ'])
               AS start_date,
           try_strptime(item ->> 'start_date_local', ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%SZ'])
               AS start_date_local,
           if(json_type(item, 'type') = 'VARCHAR', item ->> 'type', NULL) AS type,
           if(json_type(item, 'distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              item ->> 'distance', NULL)::DOUBLE AS distance,
           if(json_type(item, 'moving_time') IN ('BIGINT', 'UBIGINT'),
              item ->> 'moving_time', NULL)::BIGINT AS moving_time,
           if(json_type(item, 'name') = 'VARCHAR', item ->> 'name', NULL) AS activity_name,
           fetched_at
    FROM listed WHERE json_type(item, 'id') IN ('BIGINT', 'UBIGINT')
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, activity_id ORDER BY fetched_at DESC, page_id DESC, place DESC
    ) = 1
)
