WITH delivered AS (
    SELECT 'train_sessions' AS table_name, * FROM train_sessions
    UNION ALL
    SELECT 'test_sessions', * FROM test_sessions
), single AS (
    SELECT table_name, session_id, user_id,
        unnest(vacancy_id) AS vacancy, unnest(action_dt) AS moment, unnest(action_dt[2:]) AS next_moment
    FROM (SELECT DISTINCT * FROM delivered)
)
SELECT table_name,
    (SELECT count(*) FROM delivered WHERE delivered.table_name = names.table_name) AS n_rows,
    count(DISTINCT session_id) AS n_sessions,
    count(vacancy) AS n_actions,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT vacancy) AS n_vacancies,
    count(DISTINCT moment::DATE) AS n_dates,
    count(DISTINCT session_id) FILTER (next_moment < moment) AS unordered_sessions,
    count(vacancy) FILTER (vacancy NOT IN (SELECT vacancy_id FROM vacancies)) AS unknown_actions
FROM (VALUES ('train_sessions'), ('test_sessions')) names(table_name)
LEFT JOIN single USING (table_name)
GROUP BY names.table_name
