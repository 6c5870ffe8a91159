-- Whom each phase serves, and as of which date.
SELECT DISTINCT 'application' AS phase, user_id, DATE '2023-11-22' AS dt FROM test_sessions
UNION ALL
SELECT 'training', user_id, dt FROM last_session_targets
