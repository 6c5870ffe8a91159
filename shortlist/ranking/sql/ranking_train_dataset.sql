-- The columns that don't depend on the draw.
SELECT f.* EXCLUDE (phase), list_contains(targets, vacancy_id)::INTEGER AS target, is_test
FROM phase_features f
JOIN last_session_targets USING (user_id)
WHERE phase = 'training'
