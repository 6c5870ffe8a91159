"""Embeddings on a grid of integers, where sums and distances are exact and so the same on any cluster."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs
from shortlist.functions.vectors import to_matrix

# One row of an aggregation sums this many components at most, which keeps its generated code small.
_SUMS_PER_ROW = 16


def quantize_embeddings(embeddings: DataFrame, scale: int, *carried: str) -> DataFrame:
    """`vec_id`, the columns `carried`, and as `vector` the floor of `scale` times each component of `embedding`.

    A row is left out if its embedding is null, or has a null or non-finite component.
    """
    usable = embeddings.filter(
        "forall(embedding, x -> abs(double(x)) < double('infinity'))"
    )
    vector = F.expr(f"transform(embedding, x -> floor({scale} * double(x))) AS vector")
    return usable.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), *carried, vector
    )


def value_range(vectors: DataFrame, centres: np.ndarray) -> tuple[int, int]:
    """The least and the greatest component of any `vector` and of the `centres`, of which there must be some.

    Raises if they differ in length, or lie so far apart that a squared distance may not fit 64 bits.
    """
    least, greatest, shortest, longest = vectors.selectExpr(
        f"least(min(array_min(vector)), {centres.min()}L)",
        f"greatest(max(array_max(vector)), {centres.max()}L)",
        f"least(min(size(vector)), {centres.shape[1]})",
        f"greatest(max(size(vector)), {centres.shape[1]})",
    ).first()
    if shortest != longest:
        raise ValueError(f"the vectors have from {shortest} to {longest} components")
    if longest * (greatest - least) ** 2 >= 2**63:
        raise ValueError(
            f"distances between components from {least} to {greatest} need more than 64 bits"
        )
    return least, greatest


def take_first_vectors(vectors: DataFrame, order: str, count: int) -> np.ndarray:
    """A matrix of the `count` vectors that come first by the SQL `order`. Nulls come last, and ties go by vector."""
    first = vectors.select(F.expr(order).alias("order"), "vector").orderBy(
        F.asc_nulls_last("order"), "vector"
    )
    return np.array(first.limit(count).toArrow()["vector"].to_pylist(), np.int64)


def update_centroids(
    members: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each of the `centres` at the floor of its members' mean, if it has any, and their greatest `error`.

    A member has the number of its `centre`, and its components lie in `vector` from `start` on.
    """
    width = centres.shape[1]
    step = max(size for size in range(1, _SUMS_PER_ROW + 1) if width % size == 0)
    runs = members.selectExpr(
        "*", f"explode(sequence(0, {width - step}, {step})) AS dimension"
    )
    sums = ", ".join(
        f"sum(vector[start + dimension + {place}])" for place in range(step)
    )
    totals = (
        runs.groupBy("centre", "dimension")
        .agg(*exprs("count(*)", "max(error)", f"array({sums})"))
        .toArrow()
    )
    moved = centres.copy()
    furthest = np.zeros(len(centres), np.int64)
    if len(totals):
        centre, dimension, counts, errors = (
            column.to_numpy()[:, None] for column in totals.columns[:-1]
        )
        moved[centre, dimension + np.arange(step)], furthest[centre] = (
            to_int_matrix(totals.columns[-1]) // counts,
            errors,
        )
    return moved, furthest


def to_int_matrix(vectors: pa.Array) -> np.ndarray:
    return to_matrix(vectors, np.int64)


def squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", rows, rows)


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """From each of the integer `rows` to each of the `others`, exactly."""
    largest = int(max(np.abs(rows).max(), np.abs(others).max()))
    # Matrices of doubles are multiplied many times faster, and without error while all sums stay below 2**53.
    kind = np.float64 if rows.shape[1] * largest**2 < 2**53 else np.int64
    products = (rows.astype(kind) @ others.astype(kind).T).astype(np.int64)
    return squared_norms(rows)[:, None] - 2 * products + squared_norms(others)
