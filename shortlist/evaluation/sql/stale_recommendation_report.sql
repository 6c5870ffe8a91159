WITH lists AS (
    SELECT model_version, [list_contains(stale, vacancy) FOR vacancy IN ifnull(predictions, [])] AS flags
    FROM past_predictions, (SELECT ifnull(list(vacancy_id), []) AS stale FROM stale_vacancies)
)
SELECT model_version,
    sum(len(flags))::BIGINT AS n_entries,
    sum(len([flag FOR flag IN flags IF flag]))::BIGINT AS n_stale,
    n_stale / nullif(n_entries, 0) AS stale_share,
    count(list_position(flags, true)) AS users_affected,
    avg(list_position(flags, true) - 1) AS mean_first_pos
FROM lists
GROUP BY model_version
