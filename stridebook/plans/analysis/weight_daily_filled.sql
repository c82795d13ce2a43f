WITH measured AS (
    SELECT athlete_id, local_date AS weighed_on, avg(weight) * 0.00220462e0 AS lbs
    FROM weighings WHERE local_date IS NOT NULL AND weight > 0 GROUP BY ALL
),
calendar AS (
    SELECT athlete_id,
           unnest(generate_series(min(weighed_on), max(weighed_on), INTERVAL 1 DAY))::DATE
               AS local_date
    FROM measured GROUP BY athlete_id
),
framed AS (
    SELECT calendar.*, earlier.lbs, later.lbs - earlier.lbs AS change,
           local_date - earlier.weighed_on AS days_after,
           (later.weighed_on - earlier.weighed_on)::INT AS gap_days
    FROM calendar
    ASOF JOIN measured earlier
        ON calendar.athlete_id = earlier.athlete_id AND local_date >= earlier.weighed_on
    ASOF JOIN measured later
        ON calendar.athlete_id = later.athlete_id AND local_date <= later.weighed_on
)
SELECT athlete_id, local_date,
       if(gap_days = 0, lbs, lbs + change * days_after / gap_days) AS weight_lbs,
       gap_days = 0 AS is_measured, gap_days
FROM framed
