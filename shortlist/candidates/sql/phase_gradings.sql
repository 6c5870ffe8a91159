-- History and the factorization's list, ordered by grade.
WITH own AS (
    SELECT phase, user_id, vacancy_id, min(action_type) AS grade, max(action_dt) AS latest
    FROM phase_actions
    GROUP BY ALL
)
SELECT phase, user_id,
    list(vacancy_id ORDER BY ifnull(grade, 1.5) DESC, latest DESC, ifnull(distance, 100), vacancy_id)[:100]
        AS predictions
FROM own
FULL JOIN (SELECT * FROM phase_entries WHERE retriever = 'factor') USING (phase, user_id, vacancy_id)
GROUP BY phase, user_id
