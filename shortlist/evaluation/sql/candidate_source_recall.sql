WITH pairs AS (
    SELECT list(DISTINCT list_name) AS sources, bool_or(list_contains(targets, vacancy_id)) AS is_found
    FROM phase_candidates
    JOIN last_session_targets USING (user_id)
    WHERE phase = 'training'
    GROUP BY user_id, vacancy_id
)
SELECT source_name,
    count(sources) AS n_candidates,
    count(*) FILTER (is_found) AS n_found,
    count(*) FILTER (is_found AND len(sources) = 1) AS n_only,
    count(*) FILTER (is_found) / (SELECT sum(list_unique(targets)) FROM last_session_targets) AS recall
FROM (SELECT unnest(['applies', 'views', 'likes', 'tower', 'factor', 'any']) AS source_name)
LEFT JOIN (SELECT *, unnest(list_append(sources, 'any')) AS source_name FROM pairs) USING (source_name)
GROUP BY source_name
