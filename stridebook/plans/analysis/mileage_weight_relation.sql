WITH weights AS (
    SELECT athlete_id, date_trunc('week', local_date)::DATE AS week_start, median(weight) AS weight
    FROM weighings WHERE local_date IS NOT NULL AND weight > 0 GROUP BY ALL
),
mileage AS (
    SELECT athlete_id, week_start, sum(distance_miles) AS miles
    FROM runs WHERE distance > 0 GROUP BY ALL
),
pairs AS (
    SELECT own.athlete_id, coalesce(miles, 0) AS x, (later.weight - own.weight) * 0.00220462e0 AS y
    FROM weights own LEFT JOIN mileage USING (athlete_id, week_start)
    JOIN weights later
        ON later.athlete_id = own.athlete_id AND later.week_start = own.week_start + 7
)
SELECT athlete_id, count(*) AS pair_count,
       if(least(max(x) - min(x), max(y) - min(y)) >= 1e-6, corr(y, x), NULL) AS correlation,
       if(correlation IS NOT NULL, regr_slope(y, x), NULL) AS lbs_per_mile
FROM pairs GROUP BY athlete_id HAVING pair_count >= 4
