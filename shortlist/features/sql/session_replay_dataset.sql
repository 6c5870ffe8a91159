-- The columns that don't depend on the draw.
SELECT s.user_id, s.session_id, a.vacancy_id,
    count(*) FILTER (a.action_type = 1) AS action_1,
    count(*) FILTER (a.action_type = 2) AS action_2,
    count(*) FILTER (a.action_type = 3) AS action_3,
    max(s.place - a.place)::INTEGER AS sessions_back_first,
    min(s.place - a.place)::INTEGER AS sessions_back_last,
    EXISTS (
        SELECT 1 FROM training_actions now
        WHERE now.session_id = s.session_id AND now.vacancy_id = a.vacancy_id AND now.action_type = 1
    )::INTEGER AS target
FROM (SELECT * FROM ordered_training_sessions WHERE place > n_sessions - 5) s
JOIN training_actions a ON a.user_id = s.user_id AND a.place < s.place AND a.place > a.n_sessions - 5
GROUP BY s.user_id, s.session_id, a.vacancy_id
