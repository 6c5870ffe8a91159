SELECT user_id, n_sessions,
    list(vacancy_id[3:]::BIGINT + 1 ORDER BY place, pos)[:128] AS vacancy_codes,
    list(action_type ORDER BY place, pos)[:128] AS action_types,
    user_id[3:]::HUGEINT % 7 = 0 AS is_test
FROM log_actions
GROUP BY user_id, n_sessions
