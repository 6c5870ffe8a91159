-- Each session of both tables once, with its end.
SELECT *, list_max(action_dt) AS session_end, session_id IN (SELECT session_id FROM test_sessions) AS in_test
FROM (SELECT * FROM train_sessions UNION SELECT * FROM test_sessions)
