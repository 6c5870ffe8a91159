SELECT (row_number() OVER (ORDER BY n_actions DESC, vacancy_id))::INTEGER AS place, *
FROM (SELECT vacancy_id, count(*) AS n_actions, max(action_dt)::DATE AS last_action_date FROM log_actions GROUP BY 1)
QUALIFY place <= 10
