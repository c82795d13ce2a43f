WITH counted AS (
    SELECT *, sum(distance_miles) OVER (PARTITION BY athlete_id, week_start) AS week_miles
    FROM runs
    WHERE is_timed AND distance <= 6 * moving_time
      AND date BETWEEN DATE '2025-01-06' AND DATE '2025-03-30'
)
SELECT athlete_id, count(DISTINCT week_start) AS active_weeks,
       sum(distance_miles) / 12 AS mean_week_miles, max(week_miles) AS peak_week_miles,
       max(distance_miles) AS longest_run_miles, count(*) FILTER (distance >= 21097.5) AS long_runs,
       min(moving_time_minutes * pow(42195 / distance, 1.06e0)) FILTER (distance >= 5000)
           AS projected_minutes
FROM counted GROUP BY athlete_id
