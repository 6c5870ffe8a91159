"""Ranking metrics that use the vacancies users later applied to as ground truth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs
from shortlist.operators.topk import top_rows


def first_hit_rank_sql(predictions: str, relevant: str) -> str:
    """Build SQL for the one-based rank of the first entry of array `predictions` that is in `relevant`; null if none."""
    return f"array_position({predictions}, get(array_intersect({predictions}, {relevant}), 0))"


def hit_metric_aggregates(rank: str = "rank") -> list[Column]:
    """Return the n_users, hits and mrr aggregates. They expect one row per user, with a null `rank` for a miss."""
    return exprs(
        "count(*) AS n_users",
        f"count({rank}) AS hits",
        f"avg(coalesce(1 / {rank}, 0d)) AS mrr",
    )


def dcg_sql(ranks: str) -> str:
    """Build SQL for discounted cumulative gain, given an array of the relevant entries' ranks."""
    return f"aggregate({ranks}, 0d, (gain, rank) -> gain + 1 / log2(rank + 1))"


def mean_reciprocal_rank(scored: DataFrame, by: str, order: str, k: int) -> dict:
    """Compute MRR@k for each value of the low-cardinality column `by`, treating rows with `target` 1 as relevant.

    A user with no relevant row in the top `k` contributes 0.
    """
    top_k = top_rows(scored, f"{by}, user_id", order, k)
    reciprocal_ranks = top_k.groupBy(by, "user_id").agg(
        F.expr("max(target / rank) AS best")
    )
    return dict(reciprocal_ranks.groupBy(by).avg("best").collect())


def mean_ndcg(scored: DataFrame, by: str, order: str) -> dict:
    """Compute mean NDCG for each value of the low-cardinality column `by`, over users with a `target` 1 row.

    All rows are ranked without a cutoff; each user has only a few sessions' worth of rows.
    """
    rank_exprs = [
        f"row_number() OVER (PARTITION BY {by}, user_id ORDER BY {key})"
        for key in (order, "target DESC")
    ]
    ranked = scored.selectExpr(
        by, "user_id", "target", f"{rank_exprs[0]} AS rank", f"{rank_exprs[1]} AS ideal"
    )
    ndcg = F.expr("sum(1 / log2(rank + 1)) / sum(1 / log2(ideal + 1)) AS ndcg")
    user_ndcg = ranked.filter("target = 1").groupBy(by, "user_id").agg(ndcg)
    return dict(user_ndcg.groupBy(by).avg("ndcg").collect())
