WITH groups AS (
    SELECT app_info_id, count(*) AS span_count, count(*) FILTER (lag_ms > 86400000) AS late_spans,
           list(lag_ms ORDER BY lag_ms) AS lags
    FROM (SELECT app_info_id, last_modified_time - end_time AS lag_ms FROM spans)
    WHERE lag_ms IS NOT NULL GROUP BY ALL
)
SELECT app_info_id, app_name, span_count, late_spans,
       lags[(span_count * 50 + 99) // 100] AS p50_ms,
       lags[(span_count * 95 + 99) // 100] AS p95_ms,
       lags[(span_count * 99 + 99) // 100] AS p99_ms, lags[span_count] AS max_ms
FROM groups LEFT JOIN source_apps USING (app_info_id)
