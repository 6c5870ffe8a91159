SELECT user_id, min(action_dt) AS session_start, max(action_dt) AS session_end,
    user_id || '@' || min(action_dt)::VARCHAR AS session_id,
    list(vacancy_id ORDER BY action_dt, event_id, vacancy_id, action_type) AS vacancy_id,
    list(action_type ORDER BY action_dt, event_id, vacancy_id, action_type) AS action_type,
    list(action_dt ORDER BY action_dt) AS action_dt
FROM feed_events
GROUP BY user_id, session_number
