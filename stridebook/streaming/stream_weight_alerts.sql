SELECT athlete_id, row_id, epoch_ms(time) AS weighed_at, weight,
       lag(row_id) OVER in_order AS previous_row_id, lag(weight) OVER in_order AS previous_weight
FROM weighings WHERE time IS NOT NULL AND weight > 0
WINDOW in_order AS (PARTITION BY athlete_id ORDER BY time, row_id)
QUALIFY 100 * abs(weight - previous_weight) > 3 * previous_weight
