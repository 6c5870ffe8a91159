WITH relevant AS (
    SELECT *, row_number() OVER (PARTITION BY user_id) AS ideal_rank, unnest(['tower', 'factor']) AS retriever
    FROM (SELECT 'training' AS phase, user_id, unnest(list_distinct(targets)) AS vacancy_id FROM last_session_targets)
)
SELECT user_id, retriever,
    count(*)::INTEGER AS n_relevant,
    count(pos)::INTEGER AS n_found,
    ifnull(sum(1 / log2(pos + 2)), 0) / sum(1 / log2(ideal_rank + 1)) AS ndcg
FROM relevant
LEFT JOIN phase_entries USING (phase, user_id, retriever, vacancy_id)
GROUP BY user_id, retriever
