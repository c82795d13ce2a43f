WITH periods AS (
    SELECT athlete_id, activity_id, distance AS run_metres, epoch_us(start_date) AS run_start,
           run_start + elapsed_time * 1000000 AS run_end
    FROM current_activities WHERE type = 'Run' AND start_date IS NOT NULL AND elapsed_time > 0
),
measured AS (
    SELECT athlete_id, distance, start_time * 1000 AS span_start, end_time * 1000 AS span_end
    FROM spans WHERE start_time < end_time AND distance IS NOT NULL
)
SELECT periods.athlete_id, activity_id, run_metres,
       sum(distance * (least(run_end, span_end) - greatest(run_start, span_start))
           / (span_end - span_start)) AS health_metres,
       count(distance) AS span_count, if(run_metres > 0, health_metres / run_metres, NULL) AS ratio
FROM periods LEFT JOIN measured
    ON periods.athlete_id = measured.athlete_id AND span_start < run_end AND run_start < span_end
GROUP BY periods.athlete_id, activity_id, run_metres
