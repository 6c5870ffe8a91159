SELECT vacancy_id,
    vacancy_id[3:]::BIGINT + 1 AS vacancy_code,
    factors IS NOT NULL AS has_vector,
    ifnull(factors, list_resize([]::FLOAT[], 64, 0)) AS vector
FROM vacancies
LEFT JOIN vacancy_factors USING (vacancy_id)
