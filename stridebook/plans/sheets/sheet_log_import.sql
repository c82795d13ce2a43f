WITH tab AS (FROM sheet_rows JOIN log_sheets USING (file_id) WHERE tab_name = 'Sheet1'),
headers AS (SELECT file_id, cells[2:] AS names FROM tab WHERE row_no = 1),
dated AS (
    SELECT athlete_id, file_id, row_no, try_cast(cells[1] AS DATE) AS date, [
               cells[1 + list_position(names, 'weight_lbs')],
               cells[1 + coalesce(list_position(names, 'distance_miles_hc'),
                                  list_position(names, 'distance_miles'))],
               cells[1 + list_position(names, 'distance_miles_7d_sum')],
               cells[1 + list_position(names, 'distance_miles_strava')],
               cells[1 + list_position(names, 'moving_time_minutes')],
               cells[1 + list_position(names, 'minutes_per_mile')]
           ] AS texts
    FROM tab JOIN headers USING (file_id)
    WHERE row_no > 1 AND regexp_full_match(cells[1], '\d{4}-\d\d-\d\d') AND date IS NOT NULL
),
parsed AS (
    SELECT *, [
               if(regexp_full_match(cell, '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?')
                      AND isfinite(try_cast(cell AS DOUBLE)),
                  try_cast(cell AS DOUBLE), NULL)
               FOR cell IN texts
           ] AS numbers
    FROM dated
)
SELECT athlete_id, file_id, row_no, date,
       numbers[1] AS weight_lbs,
       numbers[2] AS distance_miles_hc,
       numbers[3] AS distance_miles_7d_sum,
       numbers[4] AS distance_miles_strava,
       numbers[5] AS moving_time_minutes,
       numbers[6] AS minutes_per_mile,
       (len([cell FOR cell IN texts IF cell != '']) - list_count(numbers))::INT AS bad_cells
FROM parsed
