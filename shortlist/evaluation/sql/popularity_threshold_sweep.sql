WITH thresholds AS (
    SELECT unnest([10, 5, 4, 3, 2, 1, 0]) AS threshold
), pools AS (
    SELECT threshold, vacancy_id, factors
    FROM (SELECT targets[1] AS vacancy_id, count(*) AS times FROM last_session_targets GROUP BY 1)
    JOIN vacancy_factors USING (vacancy_id)
    JOIN thresholds ON times >= threshold
), ranks AS (
    SELECT threshold, row_number() OVER (
        PARTITION BY threshold, user_id
        ORDER BY list_dot_product(u.factors::DOUBLE[], pools.factors::DOUBLE[]) DESC, vacancy_id
    ) AS place
    FROM (SELECT * FROM last_session_targets JOIN user_factors USING (user_id) WHERE is_test) u, pools
    QUALIFY vacancy_id = targets[1]
)
SELECT threshold, k,
    (SELECT count(*) FROM pools WHERE pools.threshold = cases.threshold) AS pool_size,
    (SELECT count(*) FROM last_session_targets WHERE is_test) AS n_users,
    count(*) FILTER (place <= k) AS hits,
    sum(if(place <= k, 1 / place, 0)) / (SELECT nullif(count(*), 0) FROM last_session_targets WHERE is_test) AS mrr
FROM (SELECT threshold, unnest([100, 200]) AS k FROM thresholds) cases
LEFT JOIN ranks USING (threshold)
GROUP BY cases.threshold, k
