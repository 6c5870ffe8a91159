WITH marked AS (
    SELECT *, bool_or(action_type = 1) OVER (PARTITION BY user_id, vacancy_id) AS applied FROM log_actions
), listed AS (
    SELECT 'applied' AS list_name, * FROM marked WHERE action_type = 1
    UNION ALL
    SELECT 'open', * FROM marked WHERE NOT applied
    UNION ALL
    SELECT 'open_likes', * FROM marked WHERE NOT applied AND action_type = 3
)
SELECT user_id, list_name,
    row_number() OVER (PARTITION BY user_id, list_name ORDER BY action_dt DESC, vacancy_id) - 1 AS pos,
    vacancy_id
FROM listed
