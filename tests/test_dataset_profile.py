from shortlist.candidates.sources import aggregate_source_features
from shortlist.ranking.datasets import FEATURES, label_profile
from shortlist.sessions.log import session_log
from shortlist.sources.storage import materialize
from tests.stages import stages_run


def test_dataset_is_profiled_in_one_pass(spark):
    feature_exprs = (
        f"if(id = 0, NULL, id + {offset}) AS {name}"
        for offset, name in enumerate(FEATURES)
    )
    key_exprs = "string(id DIV 10) AS user_id", "int(id >= 80) AS target"
    df = materialize(spark.range(100).selectExpr(*key_exprs, *feature_exprs))
    with stages_run(spark) as stages:
        profile = label_profile(df).collect()
    class_stats = [(0, 80, 8, 0.8, 1, 1, 79, 40), (1, 20, 2, 0.2, 0, 80, 99, 89.5)]
    assert sorted(map(tuple, profile)) == sorted(
        (
            target,
            name,
            *size_stats,
            min_value + offset,
            max_value + offset,
            mean + offset,
        )
        for target, *size_stats, min_value, max_value, mean in class_stats
        for offset, name in enumerate(FEATURES)
    )
    assert sum(stage.inputRecords() for stage in stages) == 100


def test_explode_stage_does_not_buffer_exploded_rows(spark):
    users_df = spark.range(1000, numPartitions=1).selectExpr("string(id) AS user_id")
    candidate_exprs = (
        "transform(sequence(0, 299), id -> string(id)) AS vacancy_id",
        "array_repeat(0.5f, 300) AS distance",
    )
    candidates_df = materialize(
        users_df.selectExpr("*", "'tower' AS retriever", *candidate_exprs)
    )
    view_exprs = (
        "array('7') AS vacancy_id",
        "array(2) AS action_type",
        "array(TIMESTAMP_NTZ '2023-11-20') AS action_dt",
    )
    features_df = aggregate_source_features(
        session_log(users_df.selectExpr("*", "user_id AS session_id", *view_exprs)),
        candidates_df,
    )
    with stages_run(spark) as stages:
        totals = features_df.selectExpr(
            "count(*)", "sum(views_count)", "sum(score_pos)"
        ).first()
    assert totals == (300_000, 1000, 1000 * sum(range(300)))
    (explode_stage,) = (
        stage for stage in stages if stage.shuffleWriteRecords() >= 300_000
    )
    assert explode_stage.peakExecutionMemory() < 300_000 * 16
