WITH zones AS (
    -- DuckDB also knows some old three-letter names that are not IANA's.
    SELECT athlete_id, time_zone FROM athletes
    WHERE time_zone IN (SELECT name FROM pg_timezone_names())
      AND (len(time_zone) != 3 OR time_zone IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST',
                                                'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
),
records AS (
    SELECT athlete_id, local_date AS stored_date, time AS instant, weight, NULL AS distance
    FROM weighings
    UNION ALL
    SELECT athlete_id, local_date, start_time, NULL, coalesce(distance, 0) FROM spans
),
corrected AS (
    SELECT *, coalesce(timezone(time_zone, timezone('UTC', epoch_ms(instant)))::DATE, stored_date)
               AS local_date
    FROM records LEFT JOIN zones USING (athlete_id)
)
SELECT athlete_id, local_date, avg(weight) AS weight, sum(distance) AS distance,
       count(*) FILTER (stored_date != local_date) AS moved_records
FROM corrected WHERE local_date IS NOT NULL GROUP BY ALL
