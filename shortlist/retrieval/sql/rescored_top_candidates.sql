SELECT user_id, count(*) AS n_scored,
    list(vacancy_id ORDER BY product DESC, vacancy_id)[:100] AS predictions,
    list(product ORDER BY product DESC, vacancy_id)[:100] AS scores
FROM (
    SELECT user_id, vacancy_id, list_dot_product(u.factors::DOUBLE[], v.factors::DOUBLE[]) AS product
    FROM candidate_union
    JOIN user_factors u USING (user_id)
    JOIN vacancy_factors v USING (vacancy_id)
    SEMI JOIN vacancies USING (vacancy_id)
)
GROUP BY user_id
