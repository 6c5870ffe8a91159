-- Who gets factors by folding in: every user of the feed, and its vacancies that the log does not have.
SELECT 'user' AS kind, user_id AS id, user_id NOT IN (SELECT user_id FROM log_actions) AS is_new, count(*) AS n_actions
FROM log_and_feed_actions
WHERE user_id IN (SELECT user_id FROM feed_events)
GROUP BY user_id
UNION ALL
SELECT 'vacancy', vacancy_id, true, count(*)
FROM feed_events
WHERE vacancy_id NOT IN (SELECT vacancy_id FROM log_actions)
GROUP BY vacancy_id
