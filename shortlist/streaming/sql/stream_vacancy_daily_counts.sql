SELECT vacancy_id, action_dt::DATE AS dt,
    count(*) FILTER (action_type = 1) AS applies,
    count(*) FILTER (action_type = 2) AS views,
    count(*) FILTER (action_type = 3) AS likes,
    count(*) AS n_actions
FROM (
    SELECT DISTINCT * EXCLUDE (received_at)
    FROM action_feed
    WHERE received_at <= action_dt + INTERVAL 24 HOURS
        AND user_id IS NOT NULL AND vacancy_id IS NOT NULL AND action_type IN (1, 2, 3)
)
GROUP BY vacancy_id, dt
