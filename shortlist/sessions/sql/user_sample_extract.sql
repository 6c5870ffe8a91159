-- The columns that don't depend on the draw.
SELECT DISTINCT user_id, n_sessions
FROM ordered_training_sessions
