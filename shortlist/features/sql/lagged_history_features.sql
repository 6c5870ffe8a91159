SELECT user_id, session_id, vacancy_id,
    min(from_oldest)::INTEGER AS lag_hist,
    min(lag) AS nearest_lag,
    count(*) FILTER (action_type = 1) AS action_1,
    count(*) FILTER (action_type = 2) AS action_2,
    count(*) FILTER (action_type = 3) AS action_3
FROM window_actions
GROUP BY user_id, session_id, vacancy_id
