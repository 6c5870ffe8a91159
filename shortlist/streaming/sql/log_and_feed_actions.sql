SELECT user_id, vacancy_id, action_type, action_dt FROM log_actions
UNION ALL
SELECT user_id, vacancy_id, action_type, action_dt FROM feed_events
