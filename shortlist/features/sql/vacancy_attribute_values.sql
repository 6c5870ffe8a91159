-- The non-null values of the attributes that affinities count.
SELECT vacancy_id, attribute, attribute_value
FROM vacancies
UNPIVOT (attribute_value FOR attribute IN (name, company_id, area_id, employment, work_schedule, work_experience))
