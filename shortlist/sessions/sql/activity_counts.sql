-- The actions of every session, user and vacancy.
SELECT 'session' AS unit, count(*) AS n FROM log_actions GROUP BY session_id
UNION ALL
SELECT 'user', count(*) FROM log_actions GROUP BY user_id
UNION ALL
SELECT 'vacancy', count(*) FROM log_actions GROUP BY vacancy_id
