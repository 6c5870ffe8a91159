"""Offline evaluation of retrievers, candidate sources and rule-based recommenders."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.candidates import rules
from shortlist.candidates.sources import (
    HISTORY_SOURCES,
    ACTION_SOURCE_SQL,
    explode_retrieved_lists,
)
from shortlist.evaluation.measures import (
    dcg_sql,
    first_hit_rank_sql,
    hit_metric_aggregates,
)
from shortlist.functions.sql import array_of, exprs
from shortlist.operators.summaries import scalar_aggregate, fill_missing_keys
from shortlist.sessions.interactions import PAIR
from shortlist.sessions.log import actions
from shortlist.sources.tables import APPLY, LIKE, RETRIEVERS

_RULES = {
    "history_baseline": rules.by_history,
    "history_plus_retrieval": rules.by_blend,
    "hybrid_rule_ranker": rules.by_grade,
}


def _join_retriever_lists(targets: DataFrame, retrieved_lists: DataFrame) -> DataFrame:
    """Return one row per target user and retriever, with the retrieved list as `listed` (empty if missing)."""
    user_retrievers = targets.selectExpr(
        "*", f"explode({array_of(RETRIEVERS)}) AS retriever"
    )
    joined = user_retrievers.join(
        retrieved_lists.select("user_id", "retriever", "vacancy_id"),
        ["user_id", "retriever"],
        "left",
    )
    return joined.selectExpr("*", "coalesce(vacancy_id, array()) AS listed")


def compute_hit_rates(
    targets: DataFrame,
    retrieved_lists: DataFrame,
    cutoffs: Sequence[int] = (100, 200, 300),
) -> DataFrame:
    """Compute hit rate and mean reciprocal rank of the first target, by retriever, holdout flag and cutoff `k`."""
    ranked = _join_retriever_lists(targets, retrieved_lists).selectExpr(
        "*", "array_position(listed, target_id) AS rank"
    )
    with_cutoffs = ranked.selectExpr(
        "retriever", "is_test", "rank", f"explode({array_of(cutoffs)}) AS k"
    )
    metrics = with_cutoffs.groupBy("retriever", "is_test", "k").agg(
        *hit_metric_aggregates("if(rank BETWEEN 1 AND k, rank, NULL)")
    )
    return metrics.selectExpr("* EXCEPT (mrr)", "hits / n_users AS hit_rate", "mrr")


def compute_user_ndcg(targets: DataFrame, retrieved_lists: DataFrame) -> DataFrame:
    """Compute NDCG per target user and retriever, treating every vacancy the user applied to as relevant."""
    ranked = _join_retriever_lists(targets, retrieved_lists).selectExpr(
        "user_id",
        "retriever",
        "size(array_distinct(targets)) AS n_relevant",
        "transform(array_intersect(listed, targets), found -> array_position(listed, found)) AS ranks",
    )
    ndcg = f"{dcg_sql('ranks')} / {dcg_sql('sequence(1, n_relevant)')} AS ndcg"
    return ranked.selectExpr(
        "user_id", "retriever", "n_relevant", "size(ranks) AS n_found", ndcg
    )


def compute_source_recall(
    prior_sessions: DataFrame, targets: DataFrame, retrieved_lists: DataFrame
) -> DataFrame:
    """Compute candidate count, hits, exclusive hits and recall for each candidate source and their union, 'any'.

    `prior_sessions` and `retrieved_lists` hold the target users' earlier sessions and retriever results.
    """
    sources = [*HISTORY_SOURCES, *RETRIEVERS]
    source_pairs = (
        actions(prior_sessions)
        .selectExpr(*PAIR, f"{ACTION_SOURCE_SQL} AS source")
        .unionByName(
            explode_retrieved_lists(retrieved_lists).selectExpr(
                *PAIR, "retriever AS source"
            )
        )
        .unionByName(
            targets.selectExpr(
                "user_id", "explode(targets) AS vacancy_id", "'target' AS source"
            )
        )
    )
    flags = [*sources, "target"]
    pairs = source_pairs.groupBy(PAIR).agg(
        *exprs(*(f"max(int(source = '{flag}')) AS {flag}" for flag in flags))
    )
    overlap_counts = (
        pairs.groupBy(flags)
        .count()
        .selectExpr("*", f"{' + '.join(sources)} AS n_sources")
    )
    map_entries = ", ".join(
        [*(f"'{source}', {source}" for source in sources), "'any', least(n_sources, 1)"]
    )
    report = (
        overlap_counts.selectExpr(
            "*", f"explode(map({map_entries})) AS (source_name, holds)"
        )
        .groupBy("source_name")
        .agg(
            *exprs(
                "sum(count * holds) AS n_candidates",
                "sum(count * holds * target) AS n_found",
                "sum(if(n_sources = 1, count * holds * target, 0)) AS n_only",
                "try_divide(sum(count * holds * target), sum(count * target)) AS recall",
            )
        )
    )
    return fill_missing_keys(
        report, ["n_candidates", "n_found", "n_only"], source_name=[*sources, "any"]
    )


def backtest_rules(states: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute hits and mean reciprocal rank per rule-based recommender, from the target users' earlier `states`."""
    rule_predictions = (
        rule(states).withColumn("recommender", F.lit(name))
        for name, rule in _RULES.items()
    )
    user_recommenders = targets.selectExpr(
        "user_id", "targets", f"explode({array_of(_RULES)}) AS recommender"
    )
    joined = user_recommenders.join(
        reduce(DataFrame.unionByName, rule_predictions),
        ["user_id", "recommender"],
        "left",
    )
    ranked = joined.selectExpr(
        "recommender", f"{first_hit_rank_sql('predictions', 'targets')} AS rank"
    )
    return fill_missing_keys(
        ranked.groupBy("recommender").agg(*hit_metric_aggregates()),
        ["n_users", "hits"],
        recommender=_RULES,
    )


def compute_history_coverage(states: DataFrame) -> DataFrame:
    """Compute each retriever's pair-level and user-level coverage of vacancies viewed or liked but not applied to."""
    scopes = {
        "not_applied": f"min_action_type <> {APPLY}",
        "liked_only": f"min_action_type = {LIKE}",
    }
    coverage_args = ", ".join(
        f"'{retriever}', {retriever}_pos IS NOT NULL" for retriever in RETRIEVERS
    )
    scope_args = ", ".join(
        f"'{scope}', {condition}" for scope, condition in scopes.items()
    )
    pairs = (
        states.selectExpr(
            "*", f"stack({len(scopes)}, {scope_args}) AS (scope, in_scope)"
        )
        .filter("in_scope")
        .selectExpr(
            "user_id",
            "scope",
            f"stack({len(RETRIEVERS)}, {coverage_args}) AS (retriever, covered)",
        )
    )
    user_counts = pairs.groupBy("retriever", "scope", "user_id").agg(
        *exprs("count(*) AS n", "count_if(covered) AS found")
    )
    report = user_counts.groupBy("retriever", "scope").agg(
        *exprs(
            "sum(n) AS n_pairs",
            "count(*) AS n_users",
            "sum(found) / sum(n) AS pair_share",
            "avg(double(found > 0)) AS user_share",
        )
    )
    return fill_missing_keys(
        report, ["n_pairs", "n_users"], retriever=RETRIEVERS, scope=scopes
    )


def audit_retrieved_lists(
    retrieved_lists: DataFrame, vacancies: DataFrame, expected_length: int
) -> DataFrame:
    """Report lists shorter than `expected_length`, unknown vacancies and catalogue coverage per retriever and phase."""
    group_cols = ["retriever", "phase"]
    length_stats = (
        retrieved_lists.selectExpr(*group_cols, "size(distance) AS n")
        .groupBy(group_cols)
        .agg(
            *exprs(
                "count(*) AS n_lists",
                f"count_if(n < {expected_length}) AS n_short",
                "count_if(n = 0) AS n_empty",
                "count(DISTINCT n) AS n_lengths",
                "sum(n) AS n_entries",
            )
        )
    )
    vacancy_counts = (
        explode_retrieved_lists(retrieved_lists)
        .groupBy(*group_cols, "vacancy_id")
        .count()
    )
    joined = vacancy_counts.join(
        vacancies.selectExpr("vacancy_id", "true AS known"), "vacancy_id", "left"
    )
    catalogue_stats = joined.groupBy(group_cols).agg(
        *exprs("sum(if(known, 0, count)) AS n_unknown", "count(known) AS n_known")
    )
    report = length_stats.join(catalogue_stats, group_cols, "left").fillna(0)
    return report.withColumn(
        "catalogue_share", F.try_divide("n_known", scalar_aggregate(vacancies))
    ).drop("n_known")
