import random
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from shortlist.operators.joins import anti_join, as_of_join, lookup_join, semi_join
from shortlist.operators.numbering import dense_index, number_rows, number_rows_by_group
from shortlist.operators.partitions import sum_partitions, task_count
from shortlist.operators.summaries import histogram
from shortlist.operators.topk import collect_top_k, top_rows
from shortlist.sessions.interactions import pair_counts
from shortlist.sessions.log import session_log
from shortlist.sources.storage import materialize
from shortlist.sources.tables import Tables
from tests.compare import collect_sorted_rows


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    df = spark.range(0, 30_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id % 3000) AS key", "xxhash64(id) AS value")


def test_lookup_join_allows_aqe_skew_join_between_aggregations(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    counts_df = skewed.groupBy("key").count()
    assert "skew=true" not in executed_plan(
        skewed.join(counts_df, "key").groupBy("key").max("value", "count")
    )
    joined_df = semi_join(lookup_join(skewed, counts_df, "key"), counts_df, "key")
    assert (
        executed_plan(joined_df.groupBy("key").max("value", "count")).count("skew=true")
        == 2
    )


def test_join_helpers_match_native_joins(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('a', 1), ('a', 2), ('b', 3), (NULL, 4) AS t(key, n)"
    )
    lookup_df = spark.sql(
        "SELECT * FROM VALUES ('a', 10), ('c', 30), (NULL, 40) AS t(key, m)"
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key", "left")
    ) == collect_sorted_rows(df.join(lookup_df, "key", "left"))
    assert collect_sorted_rows(semi_join(df, lookup_df, "key")) == [("a", 1), ("a", 2)]
    assert collect_sorted_rows(anti_join(df, lookup_df, "key")) == [("b", 3), (None, 4)]


def test_as_of_join_matches_latest_strictly_earlier_version(spark):
    df = spark.sql("SELECT 'a' AS key, explode(sequence(1, 6)) AS at")
    versions_df = spark.sql(
        "SELECT * FROM VALUES ('a', 2), ('a', 4), ('b', 0) AS t(key, since)"
    )
    result_df = as_of_join(df, versions_df, "key", at="at", since="since")
    assert dict(result_df.select("at", "since").collect()) == {
        1: None,
        2: None,
        3: 2,
        4: 2,
        5: 4,
        6: 4,
    }


@pytest.mark.parametrize("k", [3, 1500])
def test_collect_top_k_matches_per_group_sort(skewed, k):
    groups = {}
    for key, value in sorted(skewed.collect(), reverse=True):
        groups.setdefault(key, []).append(value)
    assert dict(
        collect_top_k(skewed, "key", "value DESC", k, best="value").collect()
    ) == {key: values[:k] for key, values in groups.items()}


def test_top_rows_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in executed_plan(
        top_rows(skewed, "key", "value", 3)
    )


def test_row_numbers_for_skewed_group_are_exact_and_span_partitions(
    skewed, like_a_cluster, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    numbered_df = number_rows_by_group(
        skewed, ["key"], [F.desc("value")], "pos"
    ).withColumn("task", F.spark_partition_id())
    rows = sorted(numbered_df.collect(), key=lambda row: -row.value)
    key_counts = Counter()
    for row in rows:
        assert row.pos == key_counts[row.key]
        key_counts[row.key] += 1
    assert len(rows) == 30_000 and len({row.task for row in rows if row.key == 0}) > 1
    assert "Exchange" not in executed_plan(numbered_df)


def test_global_row_numbers_have_no_gaps(spark, skewed, like_a_cluster):
    numbered_df, count = number_rows(skewed, ["value"], "pos")
    assert count == 30_000
    assert [
        row.pos for row in sorted(numbered_df.collect(), key=lambda row: row.value)
    ] == list(range(count))
    assert dense_index(skewed.limit(0), "key", "index").count() == 0


def test_row_numbers_are_stable_across_task_retries(skewed, like_a_cluster):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("stopped by the test")

    def inject_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    retried_df = materialize(
        inject_failure(
            number_rows_by_group(inject_failure(skewed), ["key"], ["value"], "pos")
        )
    )
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(
        number_rows_by_group(skewed, ["key"], ["value"], "pos")
    )


def test_histogram_includes_upper_edge_and_empty_bins(spark):
    df = spark.sql("SELECT explode(array(0, 1, 1, 3, 4, 5, NULL)) AS n")
    assert collect_sorted_rows(histogram(df, ["n"], 1, 3)) == [
        ("n", 1, 2),
        ("n", 2, 0),
        ("n", 3, 2),
    ]


def test_sum_partitions_with_tree_aggregation(spark):
    def count_and_sum(batches):
        return sum(
            np.array([len(batch), batch["id"].to_numpy().sum()]) for batch in batches
        )

    assert sum_partitions(
        spark.range(0, 18, numPartitions=20), count_and_sum, np.zeros(2)
    ).tolist() == [18, 153]


def test_task_count_scales_with_row_count():
    assert [task_count(n, 8, 10, 100) for n in (0, 35, 500, 5000)] == [1, 3, 8, 50]


def test_unused_array_columns_are_pruned(spark, awkward_dir):
    plan = executed_plan(
        pair_counts(session_log(Tables(spark, awkward_dir).session_rows()))
    )
    assert "action_dt" not in plan and "action_type" not in plan
