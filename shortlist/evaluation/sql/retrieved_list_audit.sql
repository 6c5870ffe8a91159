WITH entries AS (
    SELECT retriever, phase, vacancy, vacancy IN (SELECT vacancy_id FROM vacancies) AS known
    FROM (SELECT retriever, phase, unnest(vacancy_id) AS vacancy FROM retrieved_lists)
)
SELECT retriever, phase,
    count(*) AS n_lists,
    count(*) FILTER (len(vacancy_id) < 300) AS n_short,
    count(*) FILTER (len(vacancy_id) = 0) AS n_empty,
    count(DISTINCT len(vacancy_id)) AS n_lengths,
    sum(len(vacancy_id))::BIGINT AS n_entries,
    (SELECT count(*) FROM entries e WHERE e.retriever = l.retriever AND e.phase = l.phase AND NOT known) AS n_unknown,
    (SELECT count(DISTINCT vacancy) FROM entries e WHERE e.retriever = l.retriever AND e.phase = l.phase AND known)
        / (SELECT nullif(count(*), 0) FROM vacancies) AS catalogue_share
FROM retrieved_lists l
GROUP BY retriever, phase
