-- What each user applied to from the prediction date on.
SELECT user_id, list(DISTINCT vacancy_id) AS applied
FROM action_feed
WHERE action_type = 1 AND action_dt >= '2023-11-22' AND user_id IS NOT NULL AND vacancy_id IS NOT NULL
GROUP BY user_id
