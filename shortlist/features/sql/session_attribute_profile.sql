WITH described AS (
    SELECT * EXCLUDE (description, key_skills) FROM window_actions JOIN vacancies USING (vacancy_id)
), winners AS (
    SELECT session_id, attribute, value
    FROM described
    UNPIVOT (value FOR attribute IN (
        area_id, region_id, employment, work_schedule, work_experience, name, company_id, currency_code
    ))
    GROUP BY session_id, attribute, value
    QUALIFY row_number() OVER (PARTITION BY session_id, attribute ORDER BY count(*) DESC, value) = 1
), pay AS (
    SELECT user_id, session_id,
        min(compensation_from) AS from_min, max(compensation_from) AS from_max,
        min(compensation_to) AS to_min, max(compensation_to) AS to_max
    FROM described
    GROUP BY user_id, session_id
)
SELECT user_id, session_id,
    best['area_id'] AS area_id, best['region_id'] AS region_id, best['employment'] AS employment,
    best['work_schedule'] AS work_schedule, best['work_experience'] AS work_experience, best['name'] AS name,
    best['company_id'] AS company_id, best['currency_code'] AS currency_code,
    from_min, from_max, to_min, to_max
FROM pay
JOIN (SELECT session_id, map_from_entries(list((attribute, value))) AS best FROM winners GROUP BY 1) USING (session_id)
