WITH valid AS (
    SELECT *, action_dt BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR AS timely
    FROM action_feed
    WHERE user_id IS NOT NULL AND vacancy_id IS NOT NULL AND action_dt IS NOT NULL AND action_type IN (1, 2, 3)
), timely_events AS (
    SELECT DISTINCT * EXCLUDE (received_at), max(action_dt) OVER () - INTERVAL 2 HOURS AS cutoff FROM valid WHERE timely
), paused AS (
    SELECT *, action_dt > lag(action_dt) OVER (PARTITION BY user_id ORDER BY action_dt) + INTERVAL 30 MINUTES AS pause
    FROM timely_events
), numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY user_id ORDER BY action_dt) AS number FROM paused
), members AS (
    SELECT 'session' AS kind, user_id AS id, number::VARCHAR AS part, action_dt, action_type FROM numbered
    QUALIFY max(action_dt) OVER (PARTITION BY user_id, number) + INTERVAL 30 MINUTES < cutoff
    UNION ALL
    SELECT 'day', vacancy_id, action_dt::DATE::VARCHAR, action_dt, action_type FROM timely_events
    WHERE action_dt::DATE < cutoff::DATE
    UNION ALL
    SELECT 'untimely', vacancy_id, action_dt::DATE::VARCHAR, action_dt, action_type FROM valid WHERE NOT timely
)
SELECT kind, id, min(action_dt) AS first_dt, max(action_dt) AS last_dt,
    count(*) FILTER (action_type = 1) AS applies,
    count(*) FILTER (action_type = 2) AS views,
    count(*) FILTER (action_type = 3) AS likes
FROM members
GROUP BY kind, id, part
