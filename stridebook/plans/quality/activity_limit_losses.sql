SELECT athlete_id, count(*) AS lost_runs, coalesce(sum(distance_miles_strava), 0) AS lost_miles,
       min(date) AS first_date, max(date) AS last_date, max(recency)::BIGINT AS limit_needed
FROM log_runs WHERE recency > 100 AND date >= DATE '2025-01-01' GROUP BY ALL
