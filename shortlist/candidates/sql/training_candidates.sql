SELECT user_id, ['applies', 'views', 'likes'][action_type] AS list_name,
    row_number() OVER (PARTITION BY user_id, action_type ORDER BY action_dt DESC, vacancy_id) - 1 AS pos,
    vacancy_id, NULL::DOUBLE AS distance
FROM log_actions
WHERE NOT is_target
UNION ALL
SELECT user_id, retriever, unnest(range(len(vacancy_id))), unnest(vacancy_id), unnest(distance)::DOUBLE
FROM retrieved_lists
WHERE phase = 'training' AND user_id IN (SELECT user_id FROM log_actions)
