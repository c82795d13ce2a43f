WITH usable AS (
    FROM spans LEFT JOIN source_apps USING (app_info_id)
    WHERE local_date IS NOT NULL AND start_time < end_time AND distance >= 0
),
stretches AS (
    SELECT athlete_id, edge, lead(edge) OVER (PARTITION BY athlete_id ORDER BY edge) - edge AS ms
    FROM (SELECT DISTINCT athlete_id, unnest([start_time, end_time]) AS edge FROM usable)
),
winners AS (
    SELECT athlete_id, row_id, ms FROM stretches JOIN usable USING (athlete_id)
    WHERE start_time <= edge AND edge < end_time
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, edge ORDER BY app_priority NULLS LAST, row_id DESC
    ) = 1
),
won AS (SELECT athlete_id, row_id, sum(ms) AS ms FROM winners GROUP BY ALL)
SELECT athlete_id, local_date, sum(distance) AS raw_distance,
       sum(distance * (coalesce(ms, 0) / (end_time - start_time))) AS resolved_distance,
       coalesce(sum(ms), 0)::BIGINT AS covered_ms
FROM usable LEFT JOIN won USING (athlete_id, row_id) GROUP BY ALL
