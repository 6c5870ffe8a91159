SELECT user_id, attribute, attribute_value, count(*) AS n_actions
FROM feed_events
JOIN vacancy_attribute_values USING (vacancy_id)
GROUP BY user_id, attribute, attribute_value
