SELECT vacancy_id, count(*) AS n_actions, max(action_dt)::DATE AS last_action_date
FROM log_actions
GROUP BY vacancy_id
HAVING n_actions > 95 AND last_action_date < (SELECT max(action_dt)::DATE FROM log_actions)
