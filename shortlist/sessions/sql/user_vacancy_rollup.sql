SELECT user_id, vacancy_id, min(action_type) AS min_action_type, max(action_dt) AS last_action_dt
FROM log_actions
GROUP BY user_id, vacancy_id
