-- The 24 features of every catalogue candidate of each phase.
WITH affinities AS (
    SELECT phase, user_id, attribute, attribute_value, count(*) AS n
    FROM phase_actions
    JOIN vacancy_attribute_values USING (vacancy_id)
    GROUP BY ALL
), matches AS (
    SELECT phase, user_id, vacancy_id,
        ifnull(max(n) FILTER (attribute = 'name'), 0) AS eq_name,
        ifnull(max(n) FILTER (attribute = 'company_id'), 0) AS eq_company_id,
        ifnull(max(n) FILTER (attribute = 'area_id'), 0) AS eq_area_id,
        ifnull(max(n) FILTER (attribute = 'employment'), 0) AS eq_employment,
        ifnull(max(n) FILTER (attribute = 'work_schedule'), 0) AS eq_work_schedule,
        ifnull(max(n) FILTER (attribute = 'work_experience'), 0) AS eq_work_experience
    FROM phase_evidence
    JOIN vacancy_attribute_values USING (vacancy_id)
    LEFT JOIN affinities USING (phase, user_id, attribute, attribute_value)
    GROUP BY phase, user_id, vacancy_id
), ages AS (
    SELECT phase, session_id, rank() OVER (PARTITION BY phase, user_id ORDER BY session_end DESC) - 1 AS age
    FROM (SELECT DISTINCT phase, user_id, session_id, session_end FROM phase_actions)
), youngest AS (
    SELECT phase, user_id, vacancy_id, min(age) AS age
    FROM phase_actions
    JOIN ages USING (phase, session_id)
    GROUP BY phase, user_id, vacancy_id
), personal AS (
    SELECT * EXCLUDE (age), if(age <= 9, age, 20)::INTEGER AS sessions_back
    FROM (SELECT phase, user_id, vacancy_id, dt FROM phase_evidence JOIN phase_users USING (phase, user_id))
    JOIN phase_evidence USING (phase, user_id, vacancy_id)
    JOIN matches USING (phase, user_id, vacancy_id)
    LEFT JOIN youngest USING (phase, user_id, vacancy_id)
)
SELECT personal.*,
    ifnull(vacancy_action_1, 0) AS vacancy_action_1,
    ifnull(vacancy_action_2, 0) AS vacancy_action_2,
    ifnull(vacancy_action_3, 0) AS vacancy_action_3,
    ifnull(vacancy_actions, 0) AS vacancy_actions,
    ifnull(vacancy_actions_last_day, 0) AS vacancy_actions_last_day,
    ifnull(vacancy_actions_last_day_share, 1) AS vacancy_actions_last_day_share,
    ifnull(personal.dt - stats.dt, 30)::INTEGER AS vacancy_since_action
FROM personal
ASOF LEFT JOIN vacancy_daily_stats stats ON personal.vacancy_id = stats.vacancy_id AND personal.dt > stats.dt
