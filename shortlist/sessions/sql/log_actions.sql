-- Every action of the log.
SELECT session_id, user_id, session_end, place, n_sessions, is_target,
    unnest(range(len(vacancy_id)))::INTEGER AS pos,
    unnest(vacancy_id) AS vacancy_id,
    unnest(action_type) AS action_type,
    unnest(action_dt) AS action_dt
FROM ordered_log
