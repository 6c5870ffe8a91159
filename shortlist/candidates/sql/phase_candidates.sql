-- The five candidate lists of each phase's users.
SELECT phase, user_id, ['applies', 'views', 'likes'][action_type] AS list_name, back AS pos, vacancy_id,
    NULL::DOUBLE AS distance
FROM phase_actions
UNION ALL
SELECT phase, user_id, retriever, pos, vacancy_id, distance
FROM phase_entries
