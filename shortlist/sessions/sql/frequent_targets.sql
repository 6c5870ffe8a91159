WITH counted AS (SELECT count(*) AS n FROM last_session_targets GROUP BY targets[1])
SELECT times_target,
    count(*) FILTER (n = times_target) AS n_vacancies,
    count(*) AS vacancies_at_least,
    sum(n) / (SELECT sum(n) FROM counted) AS target_share_at_least
FROM (SELECT DISTINCT n AS times_target FROM counted)
JOIN counted ON n >= times_target
GROUP BY times_target
