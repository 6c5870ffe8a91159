-- Every action of the training sessions.
SELECT session_id, user_id, session_end, place, n_sessions,
    unnest(range(len(vacancy_id)))::INTEGER AS pos,
    unnest(vacancy_id) AS vacancy_id,
    unnest(action_type) AS action_type
FROM ordered_training_sessions
