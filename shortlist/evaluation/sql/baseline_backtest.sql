WITH own AS (
    SELECT phase, user_id, vacancy_id,
        bool_or(action_type = 1) AS applied, bool_or(action_type = 3) AS liked, max(action_dt) AS latest
    FROM phase_actions
    GROUP BY phase, user_id, vacancy_id
), lists AS (
    SELECT 'history_baseline' AS recommender, phase, user_id,
        list(vacancy_id ORDER BY applied, NOT (liked OR applied), latest DESC, vacancy_id)[:100] AS predictions
    FROM own
    GROUP BY phase, user_id
    UNION ALL
    SELECT 'history_plus_retrieval', * FROM phase_blends
    UNION ALL
    SELECT 'hybrid_rule_ranker', * FROM phase_gradings
), ranked AS (
    SELECT recommender, user_id, list_min([list_position(predictions, vacancy) FOR vacancy IN targets]) AS first_hit
    FROM lists
    JOIN last_session_targets USING (user_id)
    WHERE phase = 'training'
)
SELECT recommender, count(user_id) AS n_users, count(first_hit) AS hits,
    ifnull(sum(1 / first_hit), 0) / nullif(count(user_id), 0) AS mrr
FROM (SELECT unnest(['history_baseline', 'history_plus_retrieval', 'hybrid_rule_ranker']) AS recommender)
LEFT JOIN ranked USING (recommender)
GROUP BY recommender
