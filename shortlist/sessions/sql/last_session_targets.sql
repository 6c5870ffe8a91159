SELECT user_id, session_id, session_end::DATE AS dt,
    list(vacancy_id ORDER BY pos) AS targets,
    user_id[3:]::HUGEINT % 7 = 0 AS is_test
FROM log_actions
WHERE is_target AND action_type = 1
GROUP BY user_id, session_id, session_end
