-- The columns that don't depend on the draw.
SELECT user_id[3:]::BIGINT AS user_number, vacancy_id[3:]::BIGINT AS vacancy_number, count(*) AS n_actions
FROM log_actions
GROUP BY user_id, vacancy_id
