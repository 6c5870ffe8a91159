-- Each training session once, with its place, from 1, among its user's.
SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY session_end, session_id) AS place,
    count(*) OVER (PARTITION BY user_id) AS n_sessions
FROM (SELECT DISTINCT *, list_max(action_dt) AS session_end FROM train_sessions)
