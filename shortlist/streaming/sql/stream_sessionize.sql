SELECT user_id, min(action_dt) AS session_start, max(action_dt) AS session_end,
    count(*) AS n_actions, count(*) FILTER (action_type = 1) AS n_applies
FROM feed_events
GROUP BY user_id, session_number
