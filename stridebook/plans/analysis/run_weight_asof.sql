SELECT runs.athlete_id, activity_id, date, row_id AS weight_row_id,
       weight * 0.00220462e0 AS weight_lbs,
       (epoch_us(start_date) - time * 1000) / 3600000000 AS age_hours
FROM runs LEFT JOIN weighings
    ON runs.athlete_id = weighings.athlete_id AND weight > 0
    AND epoch_ms(time) BETWEEN start_date - INTERVAL 720 HOURS AND start_date
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY time DESC, row_id DESC) = 1
