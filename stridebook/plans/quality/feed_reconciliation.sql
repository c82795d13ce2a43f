WITH listings AS (
    SELECT athlete_id, fetched_at, page_no,
           len([item FOR item IN items IF json_type(item, 'id') IN ('BIGINT', 'UBIGINT')])
               = len(items) AS is_sound,
           [try_strptime(item ->> 'start_date', ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%SZ'])
            FOR item IN items] AS starts
    FROM responses
),
complete AS (
    SELECT athlete_id, fetched_at AS listed_at,
           min(list_min(starts)) AS oldest, max(list_max(starts)) AS newest
    FROM listings GROUP BY ALL
    HAVING bool_and(is_sound IS TRUE) AND count(DISTINCT page_no) = max(page_no)
),
covered AS (
    SELECT activity_id FROM current_activities JOIN complete USING (athlete_id)
    WHERE oldest < start_date GROUP BY activity_id, start_date, fetched_at
    HAVING start_date < max_by(newest, listed_at) AND fetched_at <= max(listed_at)
)
SELECT athlete_id, activity_id,
       CASE WHEN loaded.activity_id IS NULL THEN 'insert'
            WHEN seen.activity_id IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       concat_ws(
           ',',
           if(loaded.start_date IS DISTINCT FROM seen.start_date, 'start_date', NULL),
           if(loaded.start_date_local IS DISTINCT FROM seen.start_date_local,
              'start_date_local', NULL),
           if(loaded.type IS DISTINCT FROM seen.type, 'type', NULL),
           if(loaded.distance IS DISTINCT FROM seen.distance, 'distance', NULL),
           if(loaded.moving_time IS DISTINCT FROM seen.moving_time, 'moving_time', NULL)
       ) AS changed_columns
FROM current_activities loaded FULL JOIN sighted_activities seen USING (athlete_id, activity_id)
WHERE change_kind = 'insert'
   OR change_kind = 'update' AND changed_columns != '' AND seen.fetched_at >= loaded.fetched_at
   OR change_kind = 'delete' AND loaded.activity_id IN (FROM covered)
