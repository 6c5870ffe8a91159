SELECT vacancy_id, dt,
    count(*) FILTER (action_type = 1) AS vacancy_action_1,
    count(*) FILTER (action_type = 2) AS vacancy_action_2,
    count(*) FILTER (action_type = 3) AS vacancy_action_3,
    count(*) AS vacancy_actions,
    count(*) FILTER (action_dt::DATE = dt) AS vacancy_actions_last_day,
    count(*) FILTER (action_dt::DATE = dt) / count(*) AS vacancy_actions_last_day_share
FROM (SELECT DISTINCT vacancy_id, action_dt::DATE AS dt FROM log_actions)
JOIN log_actions USING (vacancy_id)
WHERE action_dt::DATE <= dt
GROUP BY vacancy_id, dt
