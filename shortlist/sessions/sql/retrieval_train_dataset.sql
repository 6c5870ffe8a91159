SELECT user_id, n_sessions,
    (list(vacancy_id[3:]::BIGINT + 1 ORDER BY place, pos) FILTER (NOT is_target))[:128] AS vacancy_codes,
    (list(action_type ORDER BY place, pos) FILTER (NOT is_target))[:128] AS action_types,
    user_id[3:]::HUGEINT % 7 = 0 AS is_test,
    arg_min(vacancy_id[3:]::BIGINT + 1, pos) FILTER (is_target AND action_type = 1) AS target,
    arg_max(session_id, place) AS session_id,
    max(session_end) AS session_end
FROM log_actions
GROUP BY user_id, n_sessions
HAVING bool_or(is_target)
