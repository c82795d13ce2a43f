SELECT page_id, athlete_id,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status = 401 THEN 'unauthorized'
            WHEN http_status = 429 THEN 'rate_limited' WHEN http_status != 200 THEN 'http_error'
            WHEN items IS NULL THEN 'malformed' ELSE 'ok' END AS outcome,
       len(items)::INT AS elements,
       elements - len([1 FOR item IN items IF json_type(item, 'id') IN ('BIGINT', 'UBIGINT')])::INT
           AS without_id
FROM responses
