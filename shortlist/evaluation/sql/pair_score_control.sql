WITH pairs AS (
    SELECT action_type, u.factors::DOUBLE[] AS user_vector, v.factors::DOUBLE[] AS vacancy_vector
    FROM (SELECT DISTINCT action_type, user_id, vacancy_id FROM log_actions)
    JOIN user_factors u USING (user_id)
    JOIN vacancy_factors v USING (vacancy_id)
), axes AS (
    SELECT action_type, count(*) AS n_pairs, avg(u * v) AS paired, avg(u) * avg(v) AS shuffled
    FROM (
        SELECT action_type, unnest(range(64)) AS axis, unnest(user_vector) AS u, unnest(vacancy_vector) AS v FROM pairs
    )
    GROUP BY action_type, axis
)
SELECT action_type, n_pairs, sum(paired) AS mean_score, sum(shuffled) AS shuffled_score
FROM axes
GROUP BY action_type, n_pairs
