"""Diagnostics for a stored factorization."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import array_of, exprs
from shortlist.functions.vectors import dot, from_matrix
from shortlist.operators.distances import DOT
from shortlist.operators.joins import lookup_join
from shortlist.operators.neighbours import search_cells
from shortlist.operators.summaries import scalar_aggregate, fill_missing_keys
from shortlist.retrieval.stored import map_scored_pairs
from shortlist.sessions.interactions import PAIR
from shortlist.sessions.log import actions
from shortlist.sessions.targets import target_counts
from shortlist.sources.storage import materialize


def _sum_by_action_type(
    pairs: pa.RecordBatch, users: np.ndarray, vacancies: np.ndarray
) -> pa.RecordBatch:
    action_types = pairs["action_type"].dictionary_encode(null_encoding="encode")
    masks = (
        action_types.indices.to_numpy()
        == np.arange(len(action_types.dictionary))[:, None]
    )
    return pa.record_batch(
        {
            "action_type": action_types.dictionary.cast(pa.int32()),
            "n_pairs": masks.sum(axis=1),
            "score": [pairs["score"].to_numpy()[mask].sum() for mask in masks],
            "user_vector": from_matrix(
                np.array([users[mask].mean(axis=0) for mask in masks]), np.float64
            ),
            "vacancy_vector": from_matrix(
                np.array([vacancies[mask].mean(axis=0) for mask in masks]), np.float64
            ),
        }
    )


def compare_scores_to_shuffled(
    session_rows: DataFrame, user_factors: DataFrame, vacancy_factors: DataFrame
) -> DataFrame:
    """Compare the mean score of observed pairs with a baseline of randomly permuted vacancies, per action type.

    By linearity, the mean score over the cross join of the pairs' users and vacancies equals the dot product of
    the two mean vectors, so the cross join is never computed.
    """
    pairs = actions(session_rows).select("action_type", *PAIR)
    schema = "action_type int, n_pairs bigint, score double, user_vector array<double>, vacancy_vector array<double>"
    partial_aggs = map_scored_pairs(
        pairs, user_factors, vacancy_factors, _sum_by_action_type, schema
    )
    mean_vector_exprs = [
        vector_to_array(
            Summarizer.mean(
                array_to_vector(F.col(name)), F.col("n_pairs").cast("double")
            )
        ).alias(name)
        for name in ("user_vector", "vacancy_vector")
    ]
    score_exprs = exprs(
        "sum(n_pairs) AS n_pairs", "sum(score) / sum(n_pairs) AS mean_score"
    )
    action_stats = partial_aggs.groupBy("action_type").agg(
        *score_exprs, *mean_vector_exprs
    )
    return action_stats.select(
        "action_type",
        "n_pairs",
        "mean_score",
        dot("user_vector", "vacancy_vector").alias("shuffled_score"),
    )


def sweep_popularity_thresholds(
    targets: DataFrame,
    user_factors: DataFrame,
    vacancy_factors: DataFrame,
    thresholds: Sequence[int] = (10, 5, 4, 3, 2, 1, 0),
    cutoffs: Sequence[int] = (100, 200),
) -> DataFrame:
    """Compute hits and MRR for held-out users, ranking only vacancies that are targets of at least `threshold` users.

    All thresholds run in a single search, with one cell each. Users are queried only against candidate pools that
    contain their target, since the other pools are guaranteed misses.
    """
    candidates = target_counts(targets).join(vacancy_factors, "vacancy_id")
    pools = candidates.selectExpr(
        "*", f"posexplode({array_of(thresholds)}) AS (cell, threshold)"
    )
    pools = materialize(pools.filter("times_target >= threshold"))
    held_out = targets.filter("is_test").selectExpr(
        "user_id", "target_id AS vacancy_id"
    )
    queries = lookup_join(
        held_out.join(user_factors, "user_id"), pools.drop("factors"), "vacancy_id"
    ).selectExpr(
        "struct(user_id, vacancy_id, threshold) AS id", "factors AS vector", "cell"
    )
    results = search_cells(
        queries,
        pools.selectExpr("vacancy_id AS id", "factors AS vector", "cell"),
        max(cutoffs),
        DOT,
    )
    ranked = results.selectExpr(
        "id.threshold", "array_position(neighbours, id.vacancy_id) AS rank"
    )
    hits = ranked.selectExpr("*", f"explode({array_of(cutoffs)}) AS k").filter(
        "rank BETWEEN 1 AND k"
    )
    metrics = hits.groupBy("threshold", "k").agg(
        *exprs("count(*) AS hits", "sum(1 / rank) AS reciprocals")
    )
    return (
        fill_missing_keys(
            metrics, ["hits", "reciprocals"], threshold=thresholds, k=cutoffs
        )
        .join(pools.groupBy("threshold").count(), "threshold", "left")
        .withColumn("n_users", scalar_aggregate(held_out))
        .selectExpr(
            "threshold",
            "k",
            "coalesce(count, 0) AS pool_size",
            "n_users",
            "hits",
            "try_divide(reciprocals, n_users) AS mrr",
        )
    )


def compute_search_recall(
    approximate: DataFrame, exact: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute recall@k per cutoff: the share of `approximate` results within the k-th `exact` distance, up to rounding."""
    joined = approximate.join(
        exact.selectExpr("id", "distances AS true_distances"), "id"
    )
    top_k = joined.selectExpr("*", f"explode({array_of(cutoffs)}) AS depth").selectExpr(
        "depth",
        "slice(distances, 1, depth) AS listed",
        "array_max(slice(true_distances, 1, depth)) AS reach",
    )
    hit_count_sql = "size(filter(listed, distance -> distance <= reach + 1e-6))"
    report = top_k.groupBy("depth").agg(
        *exprs("sum(size(listed)) AS n_entries", f"sum({hit_count_sql}) AS n_right")
    )
    return report.selectExpr("*", "try_divide(n_right, n_entries) AS recall")


def project_to_principal_plane(points: DataFrame) -> DataFrame:
    """Replace `factors` with `x` and `y`, the 2D PCA projection of the L2-normalized vectors."""
    if points.limit(2).count() < 2:
        return points.selectExpr("* EXCEPT (factors)", "0d AS x", "0d AS y")
    vectors = points.withColumn("vector", array_to_vector(F.col("factors")))
    normalized = Normalizer(inputCol="vector", outputCol="direction").transform(vectors)
    projected = (
        PCA(k=2, inputCol="direction", outputCol="place")
        .fit(normalized)
        .transform(normalized)
    )
    coordinates = vector_to_array(F.col("place"))
    return projected.select(
        *points.drop("factors").columns,
        coordinates[0].alias("x"),
        coordinates[1].alias("y"),
    )
