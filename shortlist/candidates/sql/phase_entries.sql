-- The entries of the retrieved lists of each phase's users.
SELECT phase, user_id, retriever,
    unnest(range(len(vacancy_id)))::INTEGER AS pos,
    unnest(vacancy_id) AS vacancy_id,
    unnest(distance)::DOUBLE AS distance
FROM phase_users
JOIN retrieved_lists USING (phase, user_id)
