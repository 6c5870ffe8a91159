"""Product quantization with codebooks trained by ball k-means (Xia et al., 2020), matching Lloyd's algorithm exactly.

Vectors are split into subvectors, each encoded as the index of the nearest centroid in its subspace's codebook.
The subvectors assigned to a centroid form a ball around it. By the triangle inequality, a subvector at distance d from
its centroid can only be reassigned to a centroid within 2d of the current one. Therefore:

- only a centroid's *neighbours*, the centroids within twice its radius, are candidates for reassignment;
- a subvector in the *stable region*, less than halfway to the nearest neighbour, keeps its code with no comparisons;
- a subvector in the n-th *ring* (annulus), between half the distance to the n-th neighbour and half the distance to
  the next, is compared with the n nearest neighbours.

Each iteration stores the codes alongside each vector and shuffles only each task's partial sums per centroid.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.vectors import from_matrix
from shortlist.llm.batches import coalesce_batches, run_offsets, split_by_size
from shortlist.llm.integer_vectors import (
    to_int_matrix,
    take_first_vectors,
    update_centroids,
    squared_distances,
    squared_norms,
    value_range,
)
from shortlist.sources.storage import IterationCheckpointer

# Vectors per batch, large enough that each ring has enough subvectors to benefit from matrix multiplication.
_VECTOR_BATCH_SIZE = 2**15

_DISTANCE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class QuantizerSettings:
    """Number of equal-length subvectors (`parts`), centroids per codebook (`entries`) and iterations (`rounds`)."""

    parts: int = 4
    entries: int = 256
    rounds: int = 4

    def __post_init__(self):
        if min(self.parts, self.entries) < 1:
            raise ValueError(f"nothing can be compressed with {self}")


def _find_nearest_centroids(
    subvectors: np.ndarray, codebook: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return each subvector's nearest centroid index among the sorted `candidates`, choosing the lowest on ties."""
    row_slices = split_by_size(
        np.full(len(subvectors), len(candidates)), _DISTANCE_BATCH_SIZE
    )
    centroids = codebook[candidates]
    return candidates[
        np.concatenate(
            [
                squared_distances(subvectors[rows], centroids).argmin(axis=1)
                for rows in row_slices
            ]
        )
    ]


def _iter_group_indices(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices at which each distinct key occurs."""
    order = np.argsort(keys, kind="stable")
    return (order[start:stop] for start, stop in pairwise(run_offsets(keys[order])))


class CentroidBallIndex:
    """Index of each centroid's `neighbours` in a `codebook`, nearest first, and the inner boundaries of their rings.

    Every subvector must lie within the radius of its assigned centroid.
    """

    def __init__(self, codebook: np.ndarray, radii: np.ndarray):
        self.codebook = codebook
        self.neighbours = []
        self.ring_starts = []
        # Halving a distance divides its square by 4. Rounding up is safe because squared distances are integers.
        for centroid_id, half_sq_distances in enumerate(
            -(-squared_distances(codebook, codebook) // 4)
        ):
            neighbour_ids = np.setdiff1d(
                np.flatnonzero(half_sq_distances <= int(radii[centroid_id]) ** 2),
                centroid_id,
            )
            self.neighbours.append(
                neighbour_ids[half_sq_distances[neighbour_ids].argsort(kind="stable")]
            )
            self.ring_starts.append(half_sq_distances[self.neighbours[centroid_id]])

    def reassign(
        self, subvectors: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given the previous `codes`, return each subvector's nearest centroid and the number of neighbours compared.

        Rings whose indices have the same bit length are processed together, which at most doubles their candidates.
        """
        new_codes = codes.copy()
        n_comparisons = np.zeros(len(codes), np.int64)
        sq_distances = squared_norms(subvectors - self.codebook[codes])
        for cluster_rows in _iter_group_indices(codes):
            centroid_id = codes[cluster_rows[0]]
            rings = np.searchsorted(
                self.ring_starts[centroid_id], sq_distances[cluster_rows], side="right"
            )
            active_rows = cluster_rows[rings > 0]
            rings = rings[rings > 0]
            for ring_group in _iter_group_indices(np.frexp(rings)[1]):
                rows = active_rows[ring_group]
                neighbours = self.neighbours[centroid_id][: rings[ring_group].max()]
                new_codes[rows] = _find_nearest_centroids(
                    subvectors[rows],
                    self.codebook,
                    np.sort(np.append(neighbours, centroid_id)),
                )
                n_comparisons[rows] = len(neighbours)
        return new_codes, n_comparisons


def _assign_codes(
    state: DataFrame, codebooks: np.ndarray, radii: np.ndarray | None
) -> DataFrame:
    """Return `state` with updated `codes`, per-subvector squared `errors` and the number of centroids `compared`.

    `radii` is None for the initial assignment, which therefore searches all centroids.
    """
    n_parts, n_centroids, subvector_dim = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ball_indexes = (
            [] if radii is None else list(map(CentroidBallIndex, codebooks, radii))
        )
        for batch in coalesce_batches(batches, _VECTOR_BATCH_SIZE):
            subvectors = (
                to_int_matrix(batch["vector"])
                .reshape(-1, n_parts, subvector_dim)
                .swapaxes(0, 1)
            )
            if ball_indexes:
                assignments = map(
                    CentroidBallIndex.reassign,
                    ball_indexes,
                    subvectors,
                    to_int_matrix(batch["codes"]).T,
                )
                codes, n_comparisons = map(np.array, zip(*assignments))
            else:
                codes = np.array(
                    [
                        _find_nearest_centroids(
                            points, codebook, np.arange(n_centroids)
                        )
                        for points, codebook in zip(subvectors, codebooks)
                    ]
                )
                n_comparisons = np.full(codes.shape, n_centroids)
            errors = squared_norms(
                subvectors - codebooks[np.arange(n_parts)[:, None], codes]
            )
            output_arrays = (
                from_matrix(codes.T, np.int32),
                from_matrix(errors.T, np.int64),
                n_comparisons.sum(axis=0),
            )
            yield pa.record_batch(
                [batch["row"], batch["vector"], *output_arrays], batch.column_names
            )

    return state.mapInArrow(encode, state.schema)


def _update_codebooks(
    state: DataFrame, codebooks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the new centroids (floored cluster means) and radii (maximum subvector distance plus centroid shift)."""
    _, n_centroids, subvector_dim = codebooks.shape
    assignments = state.selectExpr(
        "vector", "errors", "posexplode(codes) AS (part, entry)"
    ).selectExpr(
        f"part * {n_centroids} + entry AS centre",
        "vector",
        f"part * {subvector_dim} AS start",
        "errors[part] AS error",
    )
    new_codebooks, max_errors = update_centroids(
        assignments, codebooks.reshape(-1, subvector_dim)
    )
    new_codebooks = new_codebooks.reshape(codebooks.shape)
    max_errors = max_errors.reshape(-1, n_centroids)
    ceil_sqrt = np.vectorize(lambda x: x and math.isqrt(x - 1) + 1, [np.int64])
    return new_codebooks, ceil_sqrt(max_errors) + ceil_sqrt(
        squared_norms(new_codebooks - codebooks)
    )


def _most_common_dimension(vectors: DataFrame, n_parts: int) -> int:
    dim_counts = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .filter(f"length > 0 AND length % {n_parts} = 0")
    )
    most_common = dim_counts.orderBy(F.desc("count"), "length").first()
    return most_common.length if most_common else n_parts


def compress_vectors(
    vectors: DataFrame,
    settings: QuantizerSettings = QuantizerSettings(),
    initial_codebooks: np.ndarray | None = None,
) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks on all `vectors` (from `quantize_embeddings`) and return the encoded rows and the codebooks.

    Each codebook is initialized from the vectors with the smallest ids. Each iteration assigns every subvector to
    its nearest centroid (lowest index on ties) and updates each non-empty cluster's centroid to its floored mean.
    The result replaces `vector` with the final assignment's `codes`, its squared `error` and the number of centroids
    `compared`. Input columns with these names are overwritten and all others are preserved. The codebooks are indexed
    by subspace, centroid and dimension.

    Pass the codebooks of an earlier run as `initial_codebooks` to warm-start training on vectors of matching dimension.
    With zero iterations, this encodes new vectors with codes that are compatible with the earlier run.

    Rows are not deduplicated, even for initialization, where null ids sort last. With fewer vectors than requested
    centroids there is one centroid per vector, and empty input gives no rows and no centroids. Null vectors are
    dropped, as are vectors that do not have the most common dimension divisible by the number of subvectors (the
    smaller dimension on ties).
    """
    output_types = {
        "codes": "array<int>",
        "errors": "array<bigint>",
        "compared": "bigint",
    }
    packed = vectors.drop("codes", "error", "compared").selectExpr(
        "struct(* EXCEPT (vector)) AS row", "vector"
    )
    checkpointer = IterationCheckpointer()
    state = checkpointer.store(
        packed.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in output_types.items()}
        )
    )
    n_parts = settings.parts if initial_codebooks is None else len(initial_codebooks)
    dim = (
        _most_common_dimension(state, n_parts)
        if initial_codebooks is None
        else n_parts * initial_codebooks.shape[2]
    )
    state = state.filter(F.size("vector") == dim)
    seed_vectors = (
        take_first_vectors(state, "row.vec_id", settings.entries)
        if initial_codebooks is None
        else np.hstack(initial_codebooks)
    )
    codebooks = seed_vectors.reshape(
        len(seed_vectors), n_parts, dim // n_parts
    ).swapaxes(0, 1)
    if not len(seed_vectors):
        state = state.limit(0)
    else:
        value_range(state, seed_vectors)
        state = checkpointer.store(_assign_codes(state, codebooks, None))
        for _ in range(settings.rounds):
            codebooks, radii = _update_codebooks(state, codebooks)
            state = checkpointer.store(_assign_codes(state, codebooks, radii))
    error_expr = "aggregate(errors, 0L, (sum, own) -> sum + own) AS error"
    return state.selectExpr("row.*", "codes", error_expr, "compared"), codebooks


def restored(codes: Column | str, codebooks: np.ndarray) -> Column:
    """Reconstruct a vector from its `codes` by concatenating the corresponding centroids."""

    def restore(batch: pa.Array) -> pa.Array:
        centroids = codebooks[np.arange(len(codebooks)), to_int_matrix(batch)]
        return from_matrix(centroids.reshape(len(batch), -1), np.int64)

    return F.arrow_udf(restore, "array<bigint>")(codes)
