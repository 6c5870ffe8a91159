-- Each source's evidence for every candidate of each phase.
SELECT phase, user_id, vacancy_id,
    count(*) FILTER (list_name = 'likes') AS likes_count,
    count(*) FILTER (list_name = 'applies') AS applies_count,
    count(*) FILTER (list_name = 'views') AS views_count,
    ifnull(min(pos) FILTER (list_name = 'likes'), 1000) AS likes_back,
    ifnull(min(pos) FILTER (list_name = 'applies'), 1000) AS applies_back,
    ifnull(min(pos) FILTER (list_name = 'views'), 1000) AS views_back,
    ifnull(min(distance) FILTER (list_name = 'tower'), 10) AS score,
    ifnull(min(pos) FILTER (list_name = 'tower'), 1000)::INTEGER AS score_pos,
    ifnull(min(distance) FILTER (list_name = 'factor'), 10) AS fm_score,
    ifnull(min(pos) FILTER (list_name = 'factor'), 1000)::INTEGER AS fm_score_pos
FROM phase_candidates
GROUP BY phase, user_id, vacancy_id
