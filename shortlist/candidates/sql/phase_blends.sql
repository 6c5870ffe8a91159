-- Likes, views and the two-tower list in a row, without applies and repeats.
WITH first_places AS (
    SELECT phase, user_id, vacancy_id, min([list_position(['likes', 'views', 'tower'], list_name), pos]) AS place
    FROM phase_candidates
    WHERE list_name <> 'factor'
    GROUP BY phase, user_id, vacancy_id
    HAVING NOT bool_or(list_name = 'applies')
)
SELECT phase, user_id, ifnull(listed[:100], []) AS predictions
FROM phase_users
LEFT JOIN (SELECT phase, user_id, list(vacancy_id ORDER BY place) AS listed FROM first_places GROUP BY 1, 2)
    USING (phase, user_id)
