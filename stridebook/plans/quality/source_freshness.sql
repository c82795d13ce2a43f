WITH deliveries AS (
    SELECT athlete_id, 'weight' AS source_name, local_date FROM weighings
    UNION SELECT athlete_id, 'distance', local_date FROM spans
    UNION SELECT athlete_id, 'steps', local_date FROM step_spans
    UNION SELECT athlete_id, 'activities', start_date_local::DATE FROM current_activities
),
expected AS (
    SELECT athlete_id, unnest(['weight', 'distance', 'steps', 'activities']) AS source_name
    FROM (SELECT athlete_id FROM deliveries UNION SELECT athlete_id FROM athletes
          UNION SELECT athlete_id FROM activities)
)
SELECT athlete_id, source_name, max(local_date) AS last_date,
       (DATE '2025-03-31' - last_date)::INT AS days_silent, count(local_date) AS active_days,
       CASE WHEN last_date IS NULL THEN 'never' WHEN days_silent > 7 THEN 'stale'
            ELSE 'fresh' END AS status
FROM expected LEFT JOIN (FROM deliveries WHERE local_date <= DATE '2025-03-31')
    USING (athlete_id, source_name)
GROUP BY athlete_id, source_name
