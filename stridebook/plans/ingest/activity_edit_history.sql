WITH starts AS (
    SELECT * FROM fetches
    QUALIFY (type, distance, moving_time, activity_name) IS DISTINCT FROM
            lag((type, distance, moving_time, activity_name))
                OVER (PARTITION BY activity_id ORDER BY fetched_at)
)
SELECT activity_id, (row_number() OVER in_order)::INT AS version_no, athlete_id, type, distance,
       moving_time, activity_name, fetched_at AS valid_from,
       lead(fetched_at) OVER in_order AS valid_to
FROM starts WINDOW in_order AS (PARTITION BY activity_id ORDER BY fetched_at)
