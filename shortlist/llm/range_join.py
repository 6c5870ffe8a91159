"""Find near-duplicate embeddings with an exact range join on normalized vectors.

For unit vectors, a cosine similarity of at least c is equivalent to a distance of at most sqrt(2 - 2c). Each vector
is assigned to the Voronoi cell of its nearest pivot (its `home` cell) and replicated to cells that the triangle
inequality cannot rule out at that distance. Cells are then joined independently, with large cells split into tiles,
and each pair is compared at most once.

Pruning effectiveness depends on how the vectors cluster. Uniformly distributed high-dimensional vectors are
replicated to nearly every cell, making the work within a label quadratic, as with any exact method.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs
from shortlist.functions.vectors import to_matrix, unit_rows
from shortlist.llm.batches import lengths_to_offsets, run_offsets
from shortlist.llm.links import (
    LINK_SUMMARY_SCHEMA,
    LinkSummary,
    collapse_duplicates,
    replicate_to_tiles,
    assign_duplicate_clusters,
    assign_row_ids,
)
from shortlist.operators.joins import lookup_join
from shortlist.sources.storage import materialize

_DISTANCE_BATCH_SIZE = 2**18

# Allows for floating-point error in distances, so borderline vectors are still replicated.
_TOLERANCE = 1e-6

_VALID_VECTOR_SQL = (
    "label IS NOT NULL AND exists(vector, x -> x <> 0) "
    "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors, np.float64)
    return unit_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * left @ right.T).clip(0))


def _group_by_space(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[str, pa.RecordBatch | pa.Table]]:
    rows = rows.sort_by("space")
    spaces = rows["space"].to_numpy(zero_copy_only=False)
    offsets = run_offsets(spaces)
    return (
        (spaces[start], rows[start:stop]) for start, stop in zip(offsets, offsets[1:])
    )


def assign_to_pivots(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each unit vector's nearest pivot and a vector-by-pivot cell membership mask.

    If x's nearest pivot is h and y's is p, then
    d(x, p) <= d(x, y) + d(y, p) <= d(x, y) + d(y, h) <= 2 d(x, y) + d(x, h).
    So every point in p's cell is at least (d(x, p) - d(x, h)) / 2 from x. In Euclidean space, scaling by
    (d(x, p) + d(x, h)) / d(h, p) tightens this bound to the distance from x to the hyperplane between the two cells.
    """
    distances = _pairwise_distances(vectors, pivots)
    nearest_pivot = distances.argmin(axis=1)
    min_distance = distances.min(axis=1, keepdims=True)
    scale = (distances + min_distance - _TOLERANCE) / (
        _pairwise_distances(pivots[nearest_pivot], pivots) + _TOLERANCE
    )
    out_of_range = (distances - min_distance - _TOLERANCE) / 2 * np.maximum(
        1, scale
    ) > radius
    # For a pair that spans two cells, only the vector in the higher-numbered cell needs to be replicated.
    return nearest_pivot, ~out_of_range & (
        np.arange(len(pivots)) <= nearest_pivot[:, None]
    )


def _choose_pivots(
    nodes: DataFrame, cell_size: int, max_pivot_values: int
) -> Broadcast:
    n_nodes, max_dim = nodes.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    sampled = nodes.orderBy("key").limit(
        min(n_nodes // cell_size, max_pivot_values // max_dim)
    )
    by_space = _group_by_space(sampled.select("space", "vector").toArrow())
    return nodes.sparkSession.sparkContext.broadcast(
        {space: _normalize_vectors(rows["vector"]) for space, rows in by_space}
    )


def _replicate_to_cells(
    nodes: DataFrame, pivots: Broadcast, radius: float
) -> DataFrame:
    """Return one row for each `cell` a node belongs to. A space without pivots is treated as a single cell."""

    def with_cells(
        rows: pa.RecordBatch, space_pivots: np.ndarray | None
    ) -> pa.RecordBatch:
        nearest_pivot = np.zeros(len(rows), np.int64)
        in_cell = np.ones((len(rows), 1), bool)
        if space_pivots is not None:
            nearest_pivot, in_cell = assign_to_pivots(
                _normalize_vectors(rows["vector"]), space_pivots, radius
            )
        cells = pa.ListArray.from_arrays(
            lengths_to_offsets(in_cell.sum(axis=1)), in_cell.nonzero()[1]
        )
        return rows.append_column("home", pa.array(nearest_pivot)).append_column(
            "cells", cells
        )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, rows in _group_by_space(batch):
                space_pivots = pivots.value.get(space)
                step = (
                    len(rows)
                    if space_pivots is None
                    else math.ceil(_DISTANCE_BATCH_SIZE / len(space_pivots))
                )
                yield from (
                    with_cells(rows.slice(start, step), space_pivots)
                    for start in range(0, len(rows), step)
                )

    vectors = nodes.select("node", "copies", "space", "vector")
    assigned = materialize(
        vectors.mapInArrow(
            assign_cells, f"{vectors.schema.toDDL()}, home bigint, cells array<bigint>"
        )
    )
    return assigned.withColumn("cell", F.explode("cells")).drop("cells")


def _join_cells(members: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    def join_tile(key: tuple, tile: pa.Table) -> pa.Table:
        low_idx, high_idx = (
            np.flatnonzero(tile["block"].to_numpy() == block_id.as_py())
            for block_id in key[2:]
        )
        vectors = _normalize_vectors(tile["vector"])
        summary = LinkSummary(tile)
        high_vectors = vectors[high_idx].T
        step = math.ceil(_DISTANCE_BATCH_SIZE / max(1, len(high_idx)))
        for start in range(0, len(low_idx), step):
            rows, columns = (
                vectors[low_idx[start : start + step]] @ high_vectors >= min_cosine
            ).nonzero()
            left = low_idx[start + rows]
            right = high_idx[columns]
            is_unique_pair = (left < right) | (key[2] != key[3])
            summary.add(left[is_unique_pair], right[is_unique_pair])
        return pa.table(summary.batch())

    # Home vectors (`residents`) fill a cell's first blocks, then replicas (`guests`). Replica-replica pairs are skipped.
    predicates = {"residents": "cell = home", "guests": "cell <> home"}
    block_counts = exprs(
        *(
            f"ceil(count_if({predicate}) / {block_size}) AS {name}"
            for name, predicate in predicates.items()
        )
    )
    with_counts = lookup_join(
        members,
        members.groupBy("space", "cell").agg(*block_counts).filter("residents > 0"),
        ["space", "cell"],
    )
    block_sql = "if(cell = home, pmod(hash(node), residents), residents + pmod(hash(node), guests))"
    tiles = replicate_to_tiles(
        with_counts, block_sql, "if(cell = home, residents + guests, residents)"
    )
    key = ["space", "cell", "low", "high"]
    return (
        tiles.select(*key, "block", "node", "copies", "vector")
        .groupBy(*key)
        .applyInArrow(join_tile, LINK_SUMMARY_SCHEMA)
    )


def cluster_duplicate_embeddings(
    vectors: DataFrame,
    min_cosine: float,
    cell_size: int = 2048,
    max_pivot_values: int = 2**23,
) -> DataFrame:
    """Cluster near-duplicate `vectors` (`vec_id`, `embedding`, `label`).

    Vectors are linked if they share a label and their cosine similarity, computed in double precision, is at least
    `min_cosine`. Returns one row per input row: `vec_id`, `n_links`, `class_id` (the smallest id in its connected
    component) and `kept` (true for exactly one row per cluster, which has that id).

    One in every `cell_size` vectors is sampled as a pivot for its label, up to `max_pivot_values` elements in total
    to limit the broadcast size. Neither setting affects the result.

    A row has no links if its label or vector is null, or its vector is all zeros or contains a null, NaN or infinity.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other. `class_id` is null only
    if every id in the cluster is null. Empty input returns an empty result, and other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    renamed = vectors.selectExpr("vec_id AS id", "embedding AS vector", "label")
    with_space = renamed.selectExpr(
        "*", "concat(size(vector), ':', CAST(label AS string)) AS space"
    )
    key_sql = f"if({_VALID_VECTOR_SQL}, array(xxhash64(1, space, vector), xxhash64(2, space, vector)), NULL) AS key"
    rows = assign_row_ids(with_space.selectExpr("id", "space", "vector", key_sql))
    nodes = collapse_duplicates(rows, "space", "vector")
    members = _replicate_to_cells(
        nodes,
        _choose_pivots(nodes, cell_size, max_pivot_values),
        math.sqrt(2 - 2 * min_cosine),
    )
    clusters = assign_duplicate_clusters(
        rows, nodes, _join_cells(members, min_cosine, 2 * cell_size)
    )
    return clusters.selectExpr("id AS vec_id", "n_links", "class_id", "kept")
