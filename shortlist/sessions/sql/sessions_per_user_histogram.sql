WITH users AS (SELECT DISTINCT user_id, n_sessions FROM ordered_training_sessions)
SELECT bin::INTEGER AS bin_start,
    count(user_id) AS n_users,
    count(user_id) / (SELECT nullif(count(*), 0) FROM users) AS user_share
FROM range(1, 101) bins(bin)
LEFT JOIN users ON n_sessions = bin OR (bin = 100 AND n_sessions = 101)
GROUP BY bin
