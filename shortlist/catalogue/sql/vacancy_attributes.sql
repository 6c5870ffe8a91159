SELECT vacancy_id, name, company_id, area_id, ifnull(v.region_id, 'null') AS region_id,
    employment, work_schedule, work_experience,
    coalesce(v.compensation_from, v.compensation_to, 0) AS compensation_from,
    coalesce(v.compensation_to, v.compensation_from, 0) AS compensation_to,
    ifnull(v.compensation_from, 0) AS compensation_floor,
    ifnull(v.currency_code, 'RUR') AS currency_code
FROM vacancies v
