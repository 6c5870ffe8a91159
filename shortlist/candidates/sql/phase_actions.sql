-- The actions that each phase may see of its users, numbered from the newest of their type.
SELECT *, row_number() OVER (PARTITION BY phase, user_id, action_type ORDER BY action_dt DESC, vacancy_id) - 1 AS back
FROM phase_users
JOIN log_actions USING (user_id)
WHERE phase = 'application' OR NOT is_target
