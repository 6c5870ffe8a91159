-- The valid events, each once, with the number of the session that they fall in for their user.
SELECT * EXCLUDE (pause), count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER by_time AS session_number
FROM (
    SELECT * EXCLUDE (status), action_dt - lag(action_dt) OVER (PARTITION BY user_id ORDER BY action_dt) AS pause
    FROM stream_feed_ingest
    WHERE status = 'accepted'
)
WINDOW by_time AS (PARTITION BY user_id ORDER BY action_dt)
