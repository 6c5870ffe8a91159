SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY distance, vacancy_id) - 1)::INTEGER AS pos,
    vacancy_id, distance
FROM (
    SELECT user_id, vacancy_id,
        sqrt(list_dot_product(u, u) * list_dot_product(v, v)) AS lengths,
        if(lengths = 0, 1, round(1 - list_dot_product(u, v) / lengths, 9)) AS distance
    FROM (SELECT user_id, factors::DOUBLE[] AS u FROM user_factors SEMI JOIN test_sessions USING (user_id)),
        (SELECT vacancy_id, factors::DOUBLE[] AS v FROM vacancy_factors)
)
QUALIFY pos < 300
