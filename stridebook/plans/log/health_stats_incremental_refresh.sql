WITH arrivals AS (
    SELECT athlete_id, local_date,
           coalesce(epoch_ms(last_modified_time) >= TIMESTAMP '2025-03-01', false) AS is_late
    FROM (FROM weighings UNION ALL BY NAME FROM spans)
),
days AS (
    SELECT athlete_id, local_date, bool_and(is_late) AS all_late, bool_or(is_late) AS any_late
    FROM arrivals GROUP BY ALL
)
SELECT athlete_id, local_date, weight_lbs, distance_miles, distance_miles_7d_sum,
       CASE WHEN all_late THEN 'new' WHEN bool_or(any_late) OVER seven THEN 'restated'
            ELSE 'kept' END AS refresh_state
FROM health_stats JOIN days USING (athlete_id, local_date)
WINDOW seven AS (PARTITION BY athlete_id ORDER BY local_date ROWS 6 PRECEDING)
