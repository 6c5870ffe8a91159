"""Audits of delivered recommendations, which have one row of `predictions` per user and model_version.

Null lists are treated as empty throughout.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.evaluation.measures import hit_metric_aggregates
from shortlist.functions.sql import exprs
from shortlist.operators.joins import lookup_join, semi_join
from shortlist.operators.summaries import scalar_aggregate
from shortlist.sessions.interactions import PAIR
from shortlist.sources.tables import APPLY

_LIST_KEYS = ["model_version", "user_id"]
_LIST_LENGTH_SQL = "coalesce(array_size(predictions), 0)"


def _entries(delivered: DataFrame) -> DataFrame:
    return delivered.selectExpr(
        *_LIST_KEYS, "posexplode(predictions) AS (pos, vacancy_id)"
    )


def audit_delivered_lists(delivered: DataFrame, users: DataFrame) -> DataFrame:
    """Report missing `users`, list lengths, and duplicate and distinct vacancies per model version."""
    lists = delivered.join(
        users.selectExpr("user_id", "true AS wanted"), "user_id", "left"
    )
    list_stats = lists.groupBy("model_version").agg(
        *exprs(
            "count(*) AS n_users",
            "count(wanted) AS served",
            f"min({_LIST_LENGTH_SQL}) AS min_length",
            f"max({_LIST_LENGTH_SQL}) AS max_length",
            f"stddev_samp({_LIST_LENGTH_SQL}) AS length_stddev",
            f"sum({_LIST_LENGTH_SQL}) AS n_entries",
            "sum(coalesce(array_size(array_distinct(predictions)), 0)) AS n_distinct_entries",
        )
    )
    coverage = (
        _entries(delivered)
        .groupBy("model_version")
        .agg(F.expr("count(DISTINCT vacancy_id) AS n_vacancies"))
    )
    report = list_stats.join(coverage, "model_version", "left").fillna(
        {"n_vacancies": 0}
    )
    return report.withColumn(
        "served", scalar_aggregate(users) - F.col("served")
    ).withColumnRenamed("served", "missing_users")


def compute_top1_agreement(delivered: DataFrame) -> DataFrame:
    """Compute the share of users whose top-1 recommendation is unchanged between consecutive model versions."""
    versions = delivered.select("model_version").distinct()
    version_pairs = versions.selectExpr(
        "*", "lag(model_version) OVER (ORDER BY model_version) AS previous_version"
    ).dropna()
    top1 = delivered.selectExpr(*_LIST_KEYS, "get(predictions, 0) AS first").dropna()
    previous_top1 = top1.toDF("previous_version", "user_id", "previous_first")
    joined = lookup_join(top1, version_pairs, "model_version").join(
        previous_top1, ["previous_version", "user_id"]
    )
    match_count_sql = "count_if(first = previous_first) AS n_same"
    counts = joined.groupBy("model_version").agg(
        *exprs("count(*) AS n_users", match_count_sql)
    )
    report = version_pairs.join(counts, "model_version", "left").fillna(
        0, ["n_users", "n_same"]
    )
    return report.selectExpr("*", "try_divide(n_same, n_users) AS agreement")


def summarize_stale_entries(
    delivered: DataFrame, stale_vacancies: DataFrame
) -> DataFrame:
    """Report stale entries, affected users and the mean position of the first stale entry per model version."""
    entry_counts = delivered.groupBy("model_version").agg(
        F.expr(f"sum({_LIST_LENGTH_SQL}) AS n_entries")
    )
    stale_entries = semi_join(_entries(delivered), stale_vacancies, "vacancy_id")
    user_stats = stale_entries.groupBy(_LIST_KEYS).agg(
        *exprs("count(*) AS n", "min(pos) AS first_pos")
    )
    version_stats = user_stats.groupBy("model_version").agg(
        *exprs(
            "sum(n) AS n_stale",
            "count(*) AS users_affected",
            "avg(first_pos) AS mean_first_pos",
        )
    )
    return (
        entry_counts.join(version_stats, "model_version", "left")
        .fillna(0, ["n_stale", "users_affected"])
        .selectExpr(
            "model_version",
            "n_entries",
            "n_stale",
            "try_divide(n_stale, n_entries) AS stale_share",
            "users_affected",
            "mean_first_pos",
        )
    )


def later_applies(feed: DataFrame, since: datetime.date) -> DataFrame:
    """Return the distinct user-vacancy pairs with an apply in the feed on or after `since`."""
    applies = feed.filter(
        f"action_type = {APPLY} AND action_dt >= TIMESTAMP_NTZ '{since}'"
    )
    return applies.select(PAIR).dropna().distinct()


def compute_ranking_metrics(delivered: DataFrame, applies: DataFrame) -> DataFrame:
    """Compute hits and mean reciprocal rank per model version, over its users who appear in `applies`."""
    eval_lists = semi_join(delivered, applies.select("user_id").distinct(), "user_id")
    ranks = (
        semi_join(_entries(eval_lists), applies, PAIR)
        .groupBy(_LIST_KEYS)
        .agg(F.expr("min(pos) + 1 AS rank"))
    )
    metrics = (
        eval_lists.join(ranks, _LIST_KEYS, "left")
        .groupBy("model_version")
        .agg(*hit_metric_aggregates())
    )
    versions = delivered.select("model_version").distinct()
    return versions.join(metrics, "model_version", "left").fillna(
        0, ["n_users", "hits"]
    )
