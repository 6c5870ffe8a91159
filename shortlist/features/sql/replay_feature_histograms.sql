WITH feature_values AS (
    SELECT feature, value
    FROM session_replay_dataset
    UNPIVOT (value FOR feature IN (action_1, action_2, action_3, sessions_back_first, sessions_back_last))
), bins AS (
    SELECT feature, unnest([0, 1, 2, 3, 4]) AS bin_start
    FROM (SELECT unnest(['action_1', 'action_2', 'action_3', 'sessions_back_first', 'sessions_back_last']) AS feature)
)
SELECT bins.feature, bin_start,
    count(value) AS n_rows,
    (SELECT avg((sessions_back_first = sessions_back_last)::INTEGER) FROM session_replay_dataset)
        AS single_session_share
FROM bins
LEFT JOIN feature_values v ON v.feature = bins.feature AND if(value = 5, 4, value) = bin_start
GROUP BY bins.feature, bin_start
