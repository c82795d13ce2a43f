WITH loaded AS (
    SELECT *, CASE WHEN fetched_at < TIMESTAMP '2025-01-01' THEN 1
                   WHEN fetched_at < TIMESTAMP '2025-03-01' THEN 2 ELSE 3 END AS load_no
    FROM fetches
)
SELECT activity_id, athlete_id, start_date, start_date_local, type, distance, moving_time,
       fetched_at, min(load_no) OVER (PARTITION BY activity_id) AS first_load, load_no AS last_load
FROM loaded QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC) = 1
