SELECT CASE grouping(athlete_id, month_start, type)
           WHEN 0 THEN 'athlete_month_type' WHEN 1 THEN 'athlete_month' WHEN 4 THEN 'month_type'
           ELSE 'all' END AS grain,
       athlete_id, month_start, type, count(*) AS activity_count,
       count(DISTINCT athlete_id) AS athlete_count,
       coalesce(sum(distance / 1609.34e0), 0) AS distance_miles,
       coalesce(sum(moving_time / 60), 0) AS moving_time_minutes
FROM (SELECT *, date_trunc('month', start_date_local)::DATE AS month_start FROM current_activities)
WHERE month_start IS NOT NULL
GROUP BY GROUPING SETS (
    (athlete_id, month_start, type), (athlete_id, month_start), (month_start, type), ()
)
HAVING activity_count > 0
