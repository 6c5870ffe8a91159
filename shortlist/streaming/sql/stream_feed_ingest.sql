SELECT DISTINCT event_id, user_id, vacancy_id, action_type, action_dt,
    CASE
        WHEN user_id IS NULL THEN 'no_user'
        WHEN vacancy_id IS NULL THEN 'no_vacancy'
        WHEN action_dt IS NULL THEN 'no_time'
        WHEN action_type IN (1, 2, 3) THEN 'accepted'
        ELSE 'bad_type'
    END AS status
FROM action_feed
