SELECT model_version, count(applied) AS n_users, count(first_hit) AS hits,
    ifnull(sum(1 / first_hit), 0) / nullif(count(applied), 0) AS mrr
FROM (
    SELECT *, list_min([list_position(predictions, vacancy) FOR vacancy IN applied]) AS first_hit
    FROM past_predictions
    LEFT JOIN later_applies USING (user_id)
)
GROUP BY model_version
