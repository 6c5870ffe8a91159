-- Each user's first 64 vacancies and the sum of their factors.
WITH history AS (
    SELECT user_id, vacancy_id, row_number() OVER (PARTITION BY user_id ORDER BY place, pos) AS n
    FROM log_actions
    QUALIFY n <= 64
), gathered AS (
    SELECT user_id, list(vacancy_id ORDER BY n) AS vacancy_ids, count(factors) AS n_vectors, list(factors) AS terms
    FROM history
    LEFT JOIN vacancy_factors USING (vacancy_id)
    GROUP BY user_id
)
SELECT user_id, vacancy_ids, n_vectors,
    [ifnull(list_sum([term[axis]::DOUBLE FOR term IN terms]), 0) FOR axis IN range(1, 65)] AS total
FROM gathered
