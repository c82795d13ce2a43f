WITH grid AS (
    SELECT athlete_id, file_id, row_no, generate_subscripts(cells, 1)::INT AS column_no,
           unnest(cells) AS cell,
           regexp_full_match(cells[1], '\d{4}-\d\d-\d\d')
               AND try_cast(cells[1] AS DATE) IS NOT NULL AS is_dated
    FROM sheet_rows JOIN log_sheets USING (file_id) WHERE tab_name = 'Sheet1'
),
judged AS (
    SELECT body.*, coalesce(top.cell, '') AS header,
           CASE WHEN NOT body.is_dated THEN 'undated_row' WHEN column_no = 1 THEN NULL
                WHEN header NOT IN (
                    'weight_lbs', 'distance_miles_hc', 'distance_miles_7d_sum',
                    'distance_miles_strava', 'moving_time_minutes', 'minutes_per_mile',
                    'distance_miles'
                ) THEN 'own_column'
                WHEN NOT regexp_full_match(body.cell, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
                    THEN 'text_in_metric' END AS kind
    FROM grid body LEFT JOIN (FROM grid WHERE row_no = 1) top USING (file_id, column_no)
    WHERE body.row_no > 1 AND body.cell != ''
)
SELECT athlete_id, file_id, column_no, header, kind, count(*) AS cell_count,
       min(row_no) AS first_row_no
FROM judged WHERE kind IS NOT NULL GROUP BY ALL
