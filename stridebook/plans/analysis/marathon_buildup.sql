WITH race_weeks AS (
    SELECT athlete_id, activity_id AS race_id, date AS race_day,
           moving_time // 3600 AS finish_hours,
           unnest(generate_series(1, 16))::INT AS weeks_before
    FROM runs WHERE is_timed AND workout_type = 1 AND distance BETWEEN 42000 AND 43500
),
weeks AS (
    SELECT race_id, finish_hours, weeks_before, coalesce(sum(distance_miles), 0) AS miles
    FROM race_weeks LEFT JOIN runs
        ON race_weeks.athlete_id = runs.athlete_id AND distance > 0
        AND race_day - date BETWEEN 7 * weeks_before - 6 AND 7 * weeks_before
    GROUP BY ALL
)
SELECT finish_hours, weeks_before, count(*) AS marathons, avg(miles) AS mean_miles,
       median(miles) AS median_miles
FROM weeks GROUP BY ALL
