WITH RECURSIVE links AS (
    SELECT athlete_id, one.activity_id, other.activity_id AS other_id
    FROM current_activities one JOIN current_activities other USING (athlete_id, type)
    WHERE one.distance > 0 AND other.distance > 0
      AND abs(epoch_us(one.start_date) - epoch_us(other.start_date)) <= 120000000
      AND 100 * least(one.distance, other.distance) >= 95 * greatest(one.distance, other.distance)
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.athlete_id, reached.activity_id, links.other_id
    FROM reached JOIN links ON reached.other_id = links.activity_id
),
grouped AS (SELECT activity_id, athlete_id, min(other_id) AS group_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size, activity_id = group_id AS is_kept
FROM grouped QUALIFY group_size > 1
