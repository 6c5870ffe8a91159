from shortlist.features import lagged


def test_window_feature_partitions_scale_with_session_count(spark, monkeypatch):
    monkeypatch.setattr(lagged, "_SESSIONS_PER_TASK", 20, raising=False)
    sessions_df = spark.range(400).selectExpr(
        "concat('u_', id % 200) AS user_id",
        "concat('s_', id) AS session_id",
        "timestamp_seconds(id) AS session_end",
        "array('v_1', 'v_1') AS vacancy_id",
        "array(1, 2) AS action_type",
    )
    features_df = lagged.build_window_features(sessions_df)
    assert features_df.rdd.getNumPartitions() == 20
    assert [row[3:] for row in features_df.collect()] == [(1, 1, 1, 1, 0)] * 200
