SELECT session_id, pos, user_id, vacancy_id, action_type, action_dt,
    (row_number() OVER (PARTITION BY session_id ORDER BY action_dt, pos) - 1)::INTEGER AS time_pos,
    session_end,
    action_dt::DATE AS action_date
FROM log_actions
