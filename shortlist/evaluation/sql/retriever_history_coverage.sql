WITH cases(retriever, scope, lowest_type) AS (
    VALUES ('tower', 'not_applied', 2), ('tower', 'liked_only', 3),
        ('factor', 'not_applied', 2), ('factor', 'liked_only', 3)
), pairs AS (
    SELECT phase, user_id, vacancy_id, min(action_type) AS min_type
    FROM phase_actions
    WHERE phase = 'application'
    GROUP BY ALL
)
SELECT retriever, scope,
    count(min_type) AS n_pairs,
    count(DISTINCT user_id) AS n_users,
    count(pos) / nullif(count(min_type), 0) AS pair_share,
    count(DISTINCT user_id) FILTER (pos IS NOT NULL) / nullif(count(DISTINCT user_id), 0) AS user_share
FROM cases
LEFT JOIN pairs ON min_type >= lowest_type
LEFT JOIN phase_entries USING (phase, user_id, vacancy_id, retriever)
GROUP BY retriever, scope
