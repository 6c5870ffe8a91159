SELECT session_id, user_id, session_end,
    row_number() OVER by_end - 1 AS pos,
    row_number() OVER by_end <= 7 * count(*) OVER () // 10 AS is_train
FROM ordered_training_sessions
WINDOW by_end AS (ORDER BY session_end, session_id)
