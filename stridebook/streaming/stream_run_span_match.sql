WITH periods AS (
    SELECT athlete_id, activity_id, start_date, start_date + to_seconds(elapsed_time) AS end_date
    FROM fetches WHERE type = 'Run' AND start_date IS NOT NULL AND elapsed_time > 0
),
matches AS (
    SELECT DISTINCT athlete_id, activity_id, row_id, epoch_ms(start_time) AS span_start, distance
    FROM periods JOIN spans USING (athlete_id)
    WHERE start_date <= span_start AND span_start < end_date
)
SELECT * FROM (SELECT DISTINCT athlete_id, activity_id FROM periods)
LEFT JOIN matches USING (athlete_id, activity_id)
