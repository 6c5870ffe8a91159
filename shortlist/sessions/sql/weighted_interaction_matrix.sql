SELECT user_id, vacancy_id,
    dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
    dense_rank() OVER (ORDER BY vacancy_id) - 1 AS vacancy_index,
    sum([4, 1, 2][action_type])::DOUBLE AS weight
FROM training_actions
GROUP BY user_id, vacancy_id
