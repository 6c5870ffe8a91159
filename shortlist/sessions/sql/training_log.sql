SELECT session_id, user_id, vacancy_id, action_type, action_dt, session_end
FROM ordered_log
WHERE NOT is_target
