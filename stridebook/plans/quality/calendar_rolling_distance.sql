WITH calendar AS (
    SELECT athlete_id,
           unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE
               AS local_date
    FROM distance_days GROUP BY athlete_id
)
SELECT athlete_id, local_date, distance IS NOT NULL AS has_records,
       coalesce(distance, 0) * 0.000621371e0 AS distance_miles,
       if(row_number() OVER days >= 7, sum(distance_miles) OVER (days ROWS 6 PRECEDING), NULL)
           AS miles_7_days,
       if(row_number() OVER days >= 28, sum(distance_miles) OVER (days ROWS 27 PRECEDING), NULL)
           AS miles_28_days
FROM calendar LEFT JOIN distance_days USING (athlete_id, local_date)
WINDOW days AS (PARTITION BY athlete_id ORDER BY local_date)
