WITH usable AS (
    SELECT athlete_id, distance, local_date_time_start_time AS opens,
           if(local_date_time_end_time > opens, local_date_time_end_time, opens + 1) AS closes,
           epoch_ms(local_date::TIMESTAMP) AS first_midnight
    FROM spans WHERE local_date IS NOT NULL AND distance IS NOT NULL
),
pieces AS (SELECT *, unnest(range(first_midnight, closes, 86400000)) AS midnight FROM usable)
SELECT athlete_id, epoch_ms(midnight)::DATE AS local_date,
       sum(distance * ((least(closes, midnight + 86400000) - greatest(opens, midnight))
                       / (closes - opens))) AS distance,
       count(*) AS span_count
FROM pieces GROUP BY ALL
