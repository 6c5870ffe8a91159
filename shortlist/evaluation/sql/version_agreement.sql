WITH steps AS (
    SELECT model_version,
        (SELECT max(model_version) FROM past_predictions p WHERE p.model_version < v.model_version) AS previous_version
    FROM (SELECT DISTINCT model_version FROM past_predictions) v
), compared AS (
    SELECT steps.*, later.predictions[1] = earlier.predictions[1] AS same
    FROM steps
    JOIN past_predictions later USING (model_version)
    LEFT JOIN past_predictions earlier ON earlier.model_version = previous_version AND earlier.user_id = later.user_id
    WHERE previous_version IS NOT NULL
)
SELECT model_version, previous_version,
    count(same) AS n_users, count(*) FILTER (same) AS n_same, avg(same::INTEGER) AS agreement
FROM compared
GROUP BY model_version, previous_version
