SELECT user_id, session_id, firsts[greatest(len(firsts) - 1, 1):] AS predictions
FROM (
    SELECT DISTINCT user_id, session_id,
        list_filter(vacancy_id, lambda vacancy, place: list_position(vacancy_id, vacancy) = place) AS firsts
    FROM test_sessions
)
