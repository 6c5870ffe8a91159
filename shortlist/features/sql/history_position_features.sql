SELECT user_id, vacancy_id, action_type, count(*) AS n_actions, min(back) AS actions_back
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, action_type ORDER BY action_dt DESC, vacancy_id) - 1 AS back
    FROM log_actions
)
GROUP BY user_id, vacancy_id, action_type
