SELECT *, EXISTS (
           FROM current_activities logged
           WHERE logged.athlete_id = sessions.athlete_id AND elapsed_time > 0
             AND start_date <= session_end
             AND start_date + to_seconds(elapsed_time) >= session_start
       ) AS is_logged
FROM sessions
