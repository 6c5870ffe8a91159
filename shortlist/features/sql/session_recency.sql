SELECT user_id, vacancy AS vacancy_id, min(age)::INTEGER AS sessions_back
FROM (
    SELECT user_id, unnest(vacancy_id) AS vacancy,
        rank() OVER (PARTITION BY user_id ORDER BY session_end DESC) - 1 AS age
    FROM session_log_table
)
WHERE age <= 9
GROUP BY user_id, vacancy
