SELECT session_id, seen.vacancy_id, seen.dt,
    ifnull(vacancy_action_1, 0) AS vacancy_action_1,
    ifnull(vacancy_action_2, 0) AS vacancy_action_2,
    ifnull(vacancy_action_3, 0) AS vacancy_action_3,
    ifnull(vacancy_actions, 0) AS vacancy_actions,
    ifnull(vacancy_actions_last_day, 0) AS vacancy_actions_last_day,
    ifnull(vacancy_actions_last_day_share, 1) AS vacancy_actions_last_day_share,
    ifnull(seen.dt - stats.dt, 30)::INTEGER AS vacancy_since_action
FROM (SELECT DISTINCT session_id, vacancy_id, session_end::DATE AS dt FROM log_actions) seen
ASOF LEFT JOIN vacancy_daily_stats stats ON seen.vacancy_id = stats.vacancy_id AND seen.dt > stats.dt
