"""Exact k-means using a vector-approximation file (VA-file) for assignment (Weber, Schek and Blott, 1998).

Each dimension is quantized into a few cells, and a vector is approximated by its cell indices. A lookup table holds
each cell's minimum and maximum contribution to the distance from each centroid, so the approximation alone gives a
distance interval per centroid. If the lowest interval overlaps no other, its centroid is the nearest. Otherwise, the
full vector is fetched and compared only with the centroids whose intervals overlap.

Cell indices are stored alongside their vectors, so a fetch needs no join. Each iteration shuffles only the tasks'
partial sums per centroid, regardless of skew in cluster sizes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.vectors import from_matrix
from shortlist.llm.batches import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    split_by_size,
)
from shortlist.llm.integer_vectors import (
    to_int_matrix,
    take_first_vectors,
    update_centroids,
    squared_norms,
    value_range,
)
from shortlist.sources.storage import materialize

# Approximate batch size for computing bounds and differences, chosen to fit the CPU cache.
_VALUES_PER_BATCH = 2**15

_MEMBERS_SCHEMA = "vec_id bigint, cluster int, distance bigint"
_CENTROIDS_SCHEMA = "cluster int, centroid array<bigint>"


@dataclass(frozen=True)
class ClusteringSettings:
    """K-means settings. The initial centroids are the `n_clusters` vectors with the lowest SHA-256 of `<seed>:<vec_id>`.

    Each dimension has 2 ** `bits` cells, with boundaries fitted on at most `sample_rows` vectors. These two settings
    affect only how many full vectors are fetched, never the result.
    """

    n_clusters: int = 40
    rounds: int = 5
    seed: int = 2
    bits: int = 6
    sample_rows: int = 4096

    def __post_init__(self):
        if min(self.n_clusters, self.sample_rows) < 1 or not 1 <= self.bits <= 8:
            raise ValueError(f"nothing can be clustered with {self}")


@dataclass(frozen=True)
class Grid:
    """Quantization grid. For each dimension, `marks` holds the cells' lower bounds and a final exclusive upper bound."""

    marks: np.ndarray
    bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, min_value: int, max_value: int, bits: int
    ) -> "Grid":
        """Fit cells with density proportional to the square root of the `sample` density, minimising expected width."""
        boundaries = []
        for column in sample.T:
            values, counts = np.unique(column, return_counts=True)
            cumulative_mass = np.cumsum(
                np.sqrt(counts * np.diff(values, append=values[-1] + 1))
            )
            splits = values[
                np.searchsorted(
                    cumulative_mass,
                    cumulative_mass[-1] * np.arange(1, 2**bits) / 2**bits,
                )
            ]
            boundaries.append([min_value, *splits, max_value + 1])
        return cls(np.array(boundaries, np.int64), bits)

    def encode(self, vectors: np.ndarray) -> pa.BinaryArray:
        """Encode each vector as its bit-packed cell indices."""
        cells = [
            np.searchsorted(boundaries[1:-1], column, side="right")
            for boundaries, column in zip(self.marks, vectors.T)
        ]
        bits = np.unpackbits(
            np.array(cells, np.uint8).T[..., None],
            axis=2,
            count=self.bits,
            bitorder="little",
        )
        packed = np.packbits(bits.reshape(len(vectors), -1), axis=1)
        return to_binary_array(
            packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
        )

    def decode(self, approximations: pa.BinaryArray) -> np.ndarray:
        packed = from_binary_array(approximations)[0].reshape(len(approximations), -1)
        bits = np.unpackbits(packed, axis=1, count=len(self.marks) * self.bits).reshape(
            len(packed), -1, self.bits
        )
        return sum(bits[..., shift] << shift for shift in range(self.bits))

    def lookup_tables(self, centroids: np.ndarray) -> np.ndarray:
        """Return squared-distance contributions, indexed by dimension, cell, bound (lower or upper) and centroid.

        A vector's squared distance to the mean centroid is subtracted from all its distances. This preserves their
        order and greatly tightens the bounds: the remainder is linear, so its extrema lie at a cell's endpoints.
        """
        mean_centroid = centroids.sum(axis=0) // len(centroids)
        endpoints = np.stack(
            [self.marks[:, :-1], np.maximum(self.marks[:, 1:] - 1, self.marks[:, :-1])],
            axis=2,
        )[..., None]
        contributions = np.square(endpoints - centroids.T[:, None, None]) - np.square(
            endpoints - mean_centroid[:, None, None, None]
        )
        return np.stack([contributions.min(axis=2), contributions.max(axis=2)], axis=2)


def compute_distance_bounds(
    cells: np.ndarray, tables: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper distance bounds, each with shape (n_vectors, n_centroids)."""
    bounds = np.zeros((len(cells), *tables.shape[2:]), np.int64)
    for table, column in zip(tables, cells.T):
        bounds += table.take(column, axis=0)
    return bounds[:, 0], bounds[:, 1]


def _find_candidate_centroids(cells: np.ndarray, tables: np.ndarray) -> pa.ListArray:
    """Return each vector's candidate centroids: those whose lower bound is at most the smallest upper bound."""
    chunks = split_by_size(np.full(len(cells), tables[0, 0].size), _VALUES_PER_BATCH)
    bounds = (compute_distance_bounds(cells[chunk], tables) for chunk in chunks)
    is_candidate = np.concatenate(
        [lower <= upper.min(axis=1, keepdims=True) for lower, upper in bounds]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_candidate.sum(axis=1)),
        is_candidate.nonzero()[1].astype(np.int32),
    )


def _find_nearest_centroids(
    candidates: pa.ListArray, vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    vector_indices = pc.list_parent_indices(candidates).to_numpy()
    clusters = candidates.flatten().to_numpy()
    chunks = split_by_size(
        np.full(len(vector_indices), vectors.shape[1]), _VALUES_PER_BATCH
    )
    distances = np.concatenate(
        [
            squared_norms(vectors[vector_indices[chunk]] - centroids[clusters[chunk]])
            for chunk in chunks
        ]
    )
    starts = lengths_to_offsets(candidates.value_lengths().to_numpy())[:-1]
    is_nearest = distances == np.minimum.reduceat(distances, starts)[vector_indices]
    return np.minimum.reduceat(np.where(is_nearest, clusters, len(centroids)), starts)


def _assign_clusters(
    encoded_vectors: DataFrame, grid: Grid, centroids: np.ndarray
) -> DataFrame:
    """Add each vector's nearest `cluster` and a `fetched` flag indicating whether the full vector was needed."""

    def find_candidates(cells: pa.Array) -> pa.Array:
        return _find_candidate_centroids(
            grid.decode(cells), grid.lookup_tables(centroids)
        )

    def select_nearest(candidates: pa.Array, vectors: pa.Array) -> pa.Array:
        nearest = pc.list_element(candidates, 0).to_numpy().copy()
        fetched_indices = pc.indices_nonzero(vectors.is_valid())
        if len(fetched_indices):
            full_vectors = to_int_matrix(vectors.take(fetched_indices))
            nearest[fetched_indices.to_numpy()] = _find_nearest_centroids(
                candidates.take(fetched_indices), full_vectors, centroids
            )
        return pa.array(nearest)

    with_candidates = encoded_vectors.withColumn(
        "candidates", F.arrow_udf(find_candidates, "array<int>")("cells")
    )
    flagged = with_candidates.withColumn("fetched", F.size("candidates") > 1)
    return flagged.withColumn(
        "cluster",
        F.arrow_udf(select_nearest, "int")(
            "candidates", F.expr("if(fetched, vector, NULL)")
        ),
    )


def cluster_vectors(
    vectors: DataFrame,
    settings: ClusteringSettings = ClusteringSettings(),
    initial_centroids: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Cluster equal-length `vectors`, as produced by `quantize_embeddings`, and return the assignments and centroids.

    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and updates the
    centroid of each non-empty cluster to the floor of its mean. A final assignment pass gives each row's `vec_id`,
    `cluster`, squared `distance` and `fetched` flag. The second DataFrame has one `centroid` per `cluster`.

    Pass the centroids of an earlier run as `initial_centroids` to warm-start from them. With `rounds=0`, this assigns
    new vectors to the existing clusters without updating the centroids.

    Duplicate rows count separately, including as initial centroids. Rows with a null id are clustered too, but are
    chosen last as initial centroids. With fewer vectors than clusters there is one centroid per vector, and empty
    input gives empty output. Null and empty vectors are dropped, and other columns are ignored.
    """
    spark = vectors.sparkSession
    valid_vectors = materialize(
        vectors.select("vec_id", "vector").filter("size(vector) > 0")
    )
    if initial_centroids is None:
        centroids = take_first_vectors(
            valid_vectors,
            f"sha2(concat('{settings.seed}:', vec_id), 256)",
            settings.n_clusters,
        )
    else:
        centroids = np.array(
            initial_centroids.toArrow().sort_by("cluster")["centroid"].to_pylist(),
            np.int64,
        )
    if not len(centroids):
        return spark.createDataFrame(
            [], f"{_MEMBERS_SCHEMA}, fetched boolean"
        ), spark.createDataFrame([], _CENTROIDS_SCHEMA)
    min_value, max_value = value_range(valid_vectors, centroids)
    sample_df = valid_vectors.filter(
        F.pmod(F.xxhash64("vec_id"), 1 + valid_vectors.count() // settings.sample_rows)
        == 0
    )
    sample = np.array(
        [*centroids, *take_first_vectors(sample_df, "vec_id", settings.sample_rows)]
    )
    grid = Grid.fit(sample, min_value, max_value, settings.bits)

    def encode_vectors(vectors: pa.Array) -> pa.Array:
        return grid.encode(to_int_matrix(vectors))

    encoded_vectors = materialize(
        valid_vectors.withColumn(
            "cells", F.arrow_udf(encode_vectors, "binary")("vector")
        )
    )
    for _ in range(settings.rounds):
        assignments = _assign_clusters(encoded_vectors, grid, centroids).selectExpr(
            "cluster AS centre", "vector", "0 AS start"
        )
        centroids, _ = update_centroids(
            assignments.withColumn("error", F.lit(0)), centroids
        )

    centroids_table = pa.table(
        {
            "cluster": np.arange(len(centroids)),
            "centroid": from_matrix(centroids, np.int64),
        }
    )
    centroids_df = spark.createDataFrame(centroids_table, _CENTROIDS_SCHEMA)
    distance_expr = "aggregate(zip_with(vector, centroid, (a, b) -> a - b), 0L, (sum, gap) -> sum + gap * gap) AS distance"
    assignments = _assign_clusters(encoded_vectors, grid, centroids).join(
        F.broadcast(centroids_df), "cluster"
    )
    return (
        materialize(
            assignments.selectExpr("vec_id", "cluster", distance_expr, "fetched")
        ),
        centroids_df,
    )
