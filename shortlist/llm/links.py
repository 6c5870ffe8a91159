"""Compute each row's link count and duplicate cluster from a similarity join, without materializing the matched pairs.

Rows with identical content collapse into one node with a copy count. Each task emits one row per linked node: the
number of rows it is linked to, and the root of its task-local connected component. Task output is therefore linear in
task input, no matter how many pairs a group of near-duplicates contains.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs
from shortlist.operators.joins import lookup_join
from shortlist.sources.storage import materialize

LINK_SUMMARY_SCHEMA = "node bigint, links bigint, root bigint"

_EDGES_PER_FILE = 250_000


def assign_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique id column `row` and materialize the result."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()))


def collapse_duplicates(df: DataFrame, *content_cols: str) -> DataFrame:
    """Collapse rows with the same non-null `key` into one `node`, with their count `copies` and their `first` row.

    `df` must have row ids. `first` is the row with the smallest `id`, and it supplies the node's `content_cols`.
    """
    first_expr = f"min(struct(struct(id IS NULL AS nameless, id, row) AS first, {', '.join(content_cols)})) AS least"
    groups = (
        df.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(*exprs(first_expr, "count(*) AS copies"))
    )
    return materialize(
        groups.selectExpr("key", "least.first.row AS node", "copies", "least.*")
    )


def replicate_to_tiles(
    df: DataFrame, block_expr: str, n_partners_expr: str
) -> DataFrame:
    """Replicate each row to the tiles (`low`, `high`) that pair its block with the first `n_partners_expr` blocks."""
    replicated = df.selectExpr(
        "*",
        f"{block_expr} AS block",
        f"explode(sequence(0, {n_partners_expr} - 1)) AS partner",
    )
    return replicated.selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )


class LinkSummary:
    """Tracks link counts and union-find roots for `members` (`node`, `copies`). Links are given as row indices."""

    def __init__(self, members: pa.RecordBatch | pa.Table):
        self.nodes = members["node"].to_numpy()
        self.copies = members["copies"].to_numpy()
        self.links = np.zeros(len(members), np.int64)
        self.roots = np.arange(len(members))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        np.add.at(self.links, left, self.copies[right])
        np.add.at(self.links, right, self.copies[left])
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while (self.roots != (grandparents := self.roots[self.roots])).any():
                self.roots = grandparents

    def batch(self) -> pa.RecordBatch:
        linked = np.flatnonzero(self.links)
        roots = self.nodes[self.roots[linked]]
        return pa.record_batch(
            {"node": self.nodes[linked], "links": self.links[linked], "root": roots}
        )


def _is_star_forest(edges: DataFrame, n_partitions: int) -> bool:
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, true AS leaf), struct(low AS node, false AS leaf)))"
    )
    nodes = endpoints.groupBy("node").agg(F.expr("any(leaf) AND count(*) > 1 AS inner"))
    return nodes.filter("inner").coalesce(n_partitions).count() == 0


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root `node` in the materialized `pairs` to its `component`, the smallest node connected to it.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond"). The
    edge count never grows, and even a chain converges in a number of rounds logarithmic in its length.
    """
    ordered = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    # Coalesce: the session's partitions are sized for far more rows, and every round materializes the edges twice.
    n_partitions = 1 + pairs.count() // _EDGES_PER_FILE
    edges = materialize(ordered.filter("high > low").distinct().coalesce(n_partitions))
    while not _is_star_forest(edges, n_partitions):
        large_star = lookup_join(
            edges,
            _find_min_neighbours(edges, "low").coalesce(n_partitions),
            "low",
            "left",
        )
        edges = materialize(
            large_star.selectExpr("high", "coalesce(least, low) AS low").coalesce(
                n_partitions
            )
        )
        joined = lookup_join(
            edges, _find_min_neighbours(edges, "high").coalesce(n_partitions), "high"
        )
        small_star = joined.selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )
        edges = materialize(small_star.distinct().coalesce(n_partitions))
    return edges.selectExpr("high AS node", "low AS component")


def assign_duplicate_clusters(
    df: DataFrame, nodes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add `n_links`, `class_id` (the smallest id in the cluster) and `kept` (true for that representative row).

    `df` must have row ids. Exact duplicates are linked to each other. A row with a null key forms a singleton cluster.
    """
    summaries = materialize(summaries)
    link_counts = summaries.selectExpr("node", "links", "node AS component")
    components = connected_components(summaries.select("node", "root")).withColumn(
        "links", F.lit(0)
    )
    linked = (
        link_counts.unionByName(components)
        .groupBy("node")
        .agg(*exprs("sum(links) AS links", "min(component) AS component"))
    )
    link_exprs = (
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, node) AS component",
    )
    members = materialize(
        nodes.join(linked, "node", "left")
        .selectExpr("key", "first", *link_exprs)
        .filter("n_links > 0")
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    clusters = lookup_join(members, representatives, "component").select(
        "key", "n_links", "leader"
    )
    return lookup_join(df, clusters, "key", "left").selectExpr(
        *df.columns,
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader.id, id) AS class_id",
        "coalesce(leader.row, row) = row AS kept",
    )
