SELECT a.session_id, a.pos, a.user_id, a.vacancy_id, a.session_end, p.session_end AS previous_session_end
FROM training_actions a
JOIN ordered_training_sessions p ON p.user_id = a.user_id AND p.place = a.place - 1
WHERE a.action_type = 1
