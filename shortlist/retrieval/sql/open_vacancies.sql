-- The vacancies with any action, but for those that went quiet in the log and have stayed so in the feed.
SELECT vacancy_id FROM log_actions WHERE vacancy_id NOT IN (SELECT vacancy_id FROM stale_vacancies)
UNION
SELECT vacancy_id FROM feed_events
