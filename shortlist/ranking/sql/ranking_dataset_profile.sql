SELECT target, feature,
    count(*) AS n_rows,
    count(DISTINCT user_id) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY feature) AS class_share,
    count(*) - count(value) AS n_null,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value
FROM ranking_train_dataset
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (user_id, vacancy_id, dt, target, is_test))))
GROUP BY target, feature
