WITH evidence AS (
    SELECT vacancy_id, dt AS labelled, count(*) AS n_rows, sum(target) AS n_targets
    FROM ranking_train_dataset WHERE NOT is_test GROUP BY ALL
), encoded AS (
    SELECT 'training' AS phase, user_id, vacancy_id, dt FROM ranking_train_dataset
    UNION ALL
    SELECT 'application', user_id, vacancy_id, dt FROM ranking_application_dataset
)
SELECT phase, user_id, encoded.vacancy_id, dt,
    coalesce(sum(n_rows), 0)::BIGINT AS n_earlier, coalesce(sum(n_targets), 0)::BIGINT AS n_earlier_targets
FROM encoded LEFT JOIN evidence ON encoded.vacancy_id = evidence.vacancy_id AND labelled < dt
GROUP BY ALL
