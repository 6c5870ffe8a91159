SELECT vacancy_id,
    vacancy_id[3:]::BIGINT + 1 AS vacancy_code,
    company_id[3:]::BIGINT + 1 AS company_code,
    area_id[3:]::BIGINT + 1 AS area_code,
    ifnull(region_id[4:]::BIGINT + 2, 1) AS region_code,
    list_position(['flexible', 'flyInFlyOut', 'shift', 'fullDay', 'remote'], ifnull(work_schedule, 'fullDay'))
        AS schedule_code,
    list_position(['full', 'project', 'volunteer', 'probation', 'part'], ifnull(employment, 'full'))
        AS employment_code,
    list_position(
        ['between1And3', 'moreThan6', 'between3And6', 'noExperience'], ifnull(work_experience, 'between1And3')
    ) AS experience_code,
    list_position(['KGS', 'EUR', 'USD', 'AZN', 'BYR', 'UZS', 'UAH', 'GEL', 'KZT', 'RUR'], ifnull(currency_code, 'RUR'))
        AS currency_index,
    frequent_name,
    if(frequent_name, dense_rank() OVER (PARTITION BY frequent_name ORDER BY name) + 1, 1) AS name_code
FROM (SELECT *, count(*) OVER (PARTITION BY name) > 10 AS frequent_name FROM vacancies)
