SELECT user_id, list(vacancy_id ORDER BY applied, NOT (liked OR applied), latest DESC, vacancy_id)[:100] AS predictions
FROM (
    SELECT user_id, vacancy_id,
        bool_or(action_type = 1) AS applied, bool_or(action_type = 3) AS liked, max(action_dt) AS latest
    FROM log_actions
    GROUP BY user_id, vacancy_id
)
GROUP BY user_id
