WITH first_seen AS (
    SELECT activity_id, athlete_id, start_date, fetched_at,
           (SELECT max(earlier.start_date) FROM fetches earlier
            WHERE earlier.athlete_id = own.athlete_id AND earlier.fetched_at < own.fetched_at)
               AS cursor_at
    FROM fetches own QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at) = 1
)
SELECT *, (epoch_us(cursor_at) - epoch_us(start_date)) // 1000000 AS lookback_seconds
FROM first_seen WHERE start_date <= cursor_at
