WITH asked AS (
    SELECT *, unnest([100, 200, 300]) AS k
    FROM (
        SELECT 'training' AS phase, user_id, is_test, targets[1] AS vacancy_id, unnest(['tower', 'factor']) AS retriever
        FROM last_session_targets
    )
)
SELECT retriever, is_test, k,
    count(*) AS n_users,
    count(*) FILTER (pos < k) AS hits,
    count(*) FILTER (pos < k) / count(*) AS hit_rate,
    sum(if(pos < k, 1 / (pos + 1), 0)) / count(*) AS mrr
FROM asked
LEFT JOIN phase_entries USING (phase, user_id, retriever, vacancy_id)
GROUP BY retriever, is_test, k
