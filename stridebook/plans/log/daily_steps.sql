WITH days AS (
    SELECT athlete_id, local_date, coalesce(sum(step_count), 0)::BIGINT AS steps
    FROM step_spans WHERE local_date IS NOT NULL GROUP BY ALL
)
SELECT athlete_id, local_date, steps,
       if(count(*) OVER seven = 7, sum(steps) OVER seven, NULL)::BIGINT AS steps_7d_sum,
       distance, if(steps > 0, distance / steps, NULL) AS metres_per_step
FROM days LEFT JOIN distance_days USING (athlete_id, local_date)
WINDOW seven AS (PARTITION BY athlete_id ORDER BY local_date ROWS 6 PRECEDING)
