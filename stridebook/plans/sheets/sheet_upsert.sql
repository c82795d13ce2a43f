WITH tab AS (FROM sheet_rows JOIN log_sheets USING (file_id) WHERE tab_name = 'Sheet1'),
grid AS (
    SELECT file_id, row_no, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM tab
),
own_columns AS (
    SELECT file_id, place, coalesce(cell, '') AS header FROM grid
    WHERE row_no = 1 AND place > 1 AND header NOT IN (
        'weight_lbs', 'distance_miles_hc', 'distance_miles_7d_sum', 'distance_miles_strava',
        'moving_time_minutes', 'minutes_per_mile', 'distance_miles'
    )
),
typed AS (
    SELECT file_id, row_no, list(header || '=' || cell ORDER BY place) AS own_cells
    FROM grid JOIN own_columns USING (file_id, place) WHERE cell != '' GROUP BY ALL
),
dated AS (
    SELECT athlete_id, file_id, try_cast(cells[1] AS DATE) AS date, own_cells,
           row_number() OVER (PARTITION BY file_id, date ORDER BY row_no) AS seq
    FROM tab LEFT JOIN typed USING (file_id, row_no)
    WHERE row_no > 1 AND regexp_full_match(cells[1], '\d{4}-\d\d-\d\d') AND date IS NOT NULL
),
logged AS (
    SELECT *, true AS in_log,
           row_number() OVER (PARTITION BY athlete_id, date ORDER BY activity_id) AS seq
    FROM limited_log JOIN log_sheets USING (athlete_id) WHERE date >= DATE '2025-01-01'
)
SELECT athlete_id, file_id, date, seq::INT AS seq, weight_lbs, distance_miles_hc,
       distance_miles_7d_sum, distance_miles_strava, moving_time_minutes, minutes_per_mile,
       coalesce(own_cells, []) AS own_cells
FROM logged FULL JOIN dated USING (athlete_id, file_id, date, seq)
WHERE in_log OR dated.own_cells IS NOT NULL
