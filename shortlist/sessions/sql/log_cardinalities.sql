-- The exact numbers that log_cardinalities_approx estimates.
SELECT coalesce(day::VARCHAR, 'all') AS period,
    count(*) AS n_actions,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT vacancy_id) AS n_vacancies,
    count(DISTINCT (user_id, vacancy_id)) AS n_pairs
FROM (SELECT *, action_dt::DATE AS day FROM log_actions)
GROUP BY ROLLUP (day)
