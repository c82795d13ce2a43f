WITH efforts AS (
    SELECT *, round(minutes_per_mile, 6) AS compared,
           CASE WHEN distance >= 42195 THEN 'marathon' WHEN distance >= 21097.5 THEN 'half'
                WHEN distance >= 10000 THEN '10k' ELSE '5k' END AS band
    FROM runs WHERE is_timed AND distance BETWEEN 5000 AND 6 * moving_time
),
bests AS (
    SELECT * FROM efforts
    QUALIFY (compared >= min(compared) OVER (
        PARTITION BY athlete_id, band ORDER BY start_date_local, activity_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT athlete_id, band, activity_id, date, minutes_per_mile,
       lag(minutes_per_mile) OVER in_order AS previous_best,
       lead(activity_id) OVER in_order IS NULL AS still_stands
FROM bests WINDOW in_order AS (PARTITION BY athlete_id, band ORDER BY start_date_local, activity_id)
