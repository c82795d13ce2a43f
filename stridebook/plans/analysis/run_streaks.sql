WITH streaks AS (
    SELECT athlete_id, min(date) AS first_date, max(date) AS last_date,
           count(DISTINCT date)::INT AS streak_days, count(*) AS run_count,
           coalesce(sum(distance_miles), 0) AS distance_miles
    FROM (SELECT *, dense_rank() OVER (PARTITION BY athlete_id ORDER BY date) AS day_no FROM runs)
    GROUP BY athlete_id, date - day_no::INT
)
SELECT *, (first_date - lag(last_date) OVER (PARTITION BY athlete_id ORDER BY first_date) - 1)::INT
           AS rest_days_before
FROM streaks
