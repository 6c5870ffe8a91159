SELECT user_id,
    (SELECT count(DISTINCT session_id) FROM train_sessions t WHERE t.user_id = u.user_id) AS n_train_sessions,
    user_id NOT IN (SELECT user_id FROM train_sessions) AS is_cold,
    user_id IN (SELECT user_id FROM user_factors) AS has_factors,
    (
        SELECT count(*)::INTEGER FROM retrieved_lists l
        WHERE l.user_id = u.user_id AND phase = 'application' AND len(vacancy_id) > 0
    ) AS n_lists
FROM (SELECT DISTINCT user_id FROM test_sessions) u
