-- The log with each session's place, from 1, among its user's, and whether it is their target session.
SELECT *, place = n_sessions AND n_sessions > 1 AND list_contains(action_type, 1) AS is_target
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY session_end, session_id) AS place,
        count(*) OVER (PARTITION BY user_id) AS n_sessions
    FROM session_log_table
)
