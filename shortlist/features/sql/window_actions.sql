-- For each training session, the actions of the five sessions before it.
SELECT s.user_id, s.session_id, a.vacancy_id, a.action_type, lag, a.place - greatest(s.place - 6, 0) AS from_oldest
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS lag FROM ordered_training_sessions) s
JOIN training_actions a ON a.user_id = s.user_id AND a.place = s.place - lag
