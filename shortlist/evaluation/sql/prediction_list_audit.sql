SELECT model_version,
    count(*) AS n_users,
    (
        SELECT count(DISTINCT user_id) FROM test_sessions
        WHERE user_id NOT IN (SELECT user_id FROM past_predictions p WHERE p.model_version = l.model_version)
    ) AS missing_users,
    min(len(listed))::INTEGER AS min_length,
    max(len(listed))::INTEGER AS max_length,
    stddev_samp(len(listed)) AS length_stddev,
    sum(len(listed))::BIGINT AS n_entries,
    sum(list_unique(listed))::BIGINT AS n_distinct_entries,
    list_unique(flatten(list(listed)))::BIGINT AS n_vacancies
FROM (SELECT model_version, ifnull(predictions, []) AS listed FROM past_predictions) l
GROUP BY model_version
