WITH attempts AS (
    SELECT athlete_id, fetched_at, bool_or(items IS NULL) AS failed,
           bool_or(http_status = 401) AS signed_out
    FROM responses GROUP BY ALL
),
placed AS (
    SELECT *, max(fetched_at) FILTER (NOT failed) OVER forwards AS last_success,
           min(fetched_at) FILTER (NOT failed) OVER backwards AS recovered_at
    FROM attempts
    WINDOW forwards AS (PARTITION BY athlete_id ORDER BY fetched_at),
           backwards AS (PARTITION BY athlete_id ORDER BY fetched_at DESC)
)
SELECT athlete_id, last_success, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
       recovered_at, count(*) AS failed_fetches, count(*) FILTER (signed_out) AS signed_out_fetches
FROM placed WHERE failed GROUP BY ALL
