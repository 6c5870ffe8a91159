WITH leaks AS (
    SELECT user_id, vacancy_id, session_end::DATE AS dt,
        count(*) AS leaked_actions, count(*) FILTER (action_type = 1) AS leaked_applies
    FROM log_actions
    WHERE is_target AND action_dt::DATE < session_end::DATE
    GROUP BY ALL
)
SELECT leaks.*, count(*) AS vacancy_actions, count(*) FILTER (NOT is_target) AS clean_actions
FROM leaks
JOIN log_actions a ON a.vacancy_id = leaks.vacancy_id AND a.action_dt::DATE < dt
GROUP BY ALL
