"""Partitioning for compute-heavy workloads, and distributed sums over the resulting partitions."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.vectors import from_matrix, to_matrix

# Approximate number of partial sums merged per task at each level of the tree aggregation.
_FAN_IN = 16

# Maximum combined size, in bytes, for collecting more than one partial sum to the driver.
_MAX_COLLECT_BYTES = 2**20

# Number of consecutive keys per group when aggregating sparse sums.
_KEYS_PER_SUM = 4096

Reduction = Callable[[Iterator[pa.RecordBatch]], np.ndarray]
SparseReduction = Callable[[Iterator[pa.RecordBatch]], tuple[np.ndarray, np.ndarray]]


class FinalizedSum(NamedTuple):
    """A sum with initial value `zero` and a finalizer `of` that maps the total to a small array of the same dtype."""

    zero: np.ndarray
    of: Callable[[np.ndarray], np.ndarray]


def task_count(n_rows: int, cores: int, min_rows: int, max_rows: int) -> int:
    """Return the task count: one per core, fewer if each would get under `min_rows`, more if over `max_rows`."""
    return max(1, math.ceil(n_rows / max_rows), min(cores, n_rows // min_rows))


def repartition_evenly(
    rows: DataFrame,
    key: Sequence[str],
    min_rows: int,
    max_rows: int,
    n_rows: int | None = None,
) -> DataFrame:
    """Hash-partition `rows` evenly by their unique `key`, sorting each partition for a deterministic order.

    Triggers a count unless `n_rows` is given, which is cheap only for a materialized table.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = task_count(
        rows.count() if n_rows is None else n_rows, cores, min_rows, max_rows
    )
    return rows.repartition(n_partitions, *key).sortWithinPartitions(*key)


def _reduce_partitions(
    rows: DataFrame, reducer: Reduction, dtype: np.dtype
) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield pa.record_batch(
                {"sum": [reducer(chain([first], batches)).astype(dtype).tobytes()]}
            )

    return rows.mapInArrow(reduce_partition, "sum binary")


def _sum_packed_arrays(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> np.ndarray:
    return sum(
        np.frombuffer(packed.as_buffer(), dtype)
        for batch in batches
        for packed in batch["sum"]
    )


def sum_partitions(
    rows: DataFrame, reducer: Reduction, initial: np.ndarray | FinalizedSum
) -> np.ndarray:
    """Apply `reducer` to each non-empty partition and add the results to `initial`, whose shape and dtype they share.

    Uses tree aggregation on the executors, so the driver collects only one partial sum or a few small ones.
    For a `FinalizedSum`, the root task sends only the finalized result, which is returned as a flat array.
    """
    zero, finalize = initial if isinstance(initial, FinalizedSum) else (initial, None)
    merge_sums = partial(_sum_packed_arrays, dtype=zero.dtype)
    n_partitions = rows.rdd.getNumPartitions()

    def build_result(flat_sum: np.ndarray) -> np.ndarray:
        total = (zero.ravel() + flat_sum).reshape(zero.shape)
        return finalize(total).ravel() if finalize else total

    while n_partitions > min(_FAN_IN, max(1, _MAX_COLLECT_BYTES // zero.nbytes)):
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        partial_sums = _reduce_partitions(rows, reducer, zero.dtype).withColumn(
            "part", F.spark_partition_id()
        )
        rows, reducer = (
            partial_sums.repartitionById(n_partitions, "part").sortWithinPartitions(
                "part"
            ),
            merge_sums,
        )
    if finalize and n_partitions == 1:
        result = _reduce_partitions(
            rows, lambda batches: build_result(reducer(batches).ravel()), zero.dtype
        ).toArrow()
        return merge_sums(result.to_batches()) if len(result) else build_result(0)
    return build_result(
        merge_sums(_reduce_partitions(rows, reducer, zero.dtype).toArrow().to_batches())
    )


def gram_matrix(vectors: DataFrame, size: int) -> np.ndarray:
    """Compute the Gram matrix: the sum of the outer products of each `vector`, of length `size`, with itself."""

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        blocks = (to_matrix(batch["vector"], np.float64) for batch in batches)
        return sum(block.T @ block for block in blocks)

    return sum_partitions(
        vectors.select("vector"), compute_partial_gram, np.zeros((size, size))
    )


def _sum_by_key(parts: pa.Table) -> pa.Table:
    keys, key_indices = np.unique(parts["key"].to_numpy(), return_inverse=True)
    sums = np.transpose(
        [np.bincount(key_indices, column) for column in to_matrix(parts["values"]).T]
    )
    return pa.table({"key": keys, "values": from_matrix(sums)})


def sum_sparse(
    rows: DataFrame, reducer: SparseReduction, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum by key the vectors of length `width` that `reducer` emits for each partition, and return (keys, sums).

    Beyond a few partitions, Spark pre-aggregates by key range so that the driver collects each key only once.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            keys, values = reducer(chain([first], batches))
            yield pa.record_batch({"key": keys, "values": from_matrix(values)})

    parts = rows.mapInArrow(reduce_partition, "key bigint, values array<float>")
    if rows.rdd.getNumPartitions() > _FAN_IN:
        key_ranges = parts.withColumn(
            "range", F.expr(f"key DIV {_KEYS_PER_SUM}")
        ).groupBy("range")
        parts = key_ranges.applyInArrow(_sum_by_key, parts.schema)
    if not len(collected := parts.toArrow()):
        return np.empty(0, np.int64), np.empty((0, width), np.float32)
    totals = _sum_by_key(collected)
    return totals["key"].to_numpy(), to_matrix(totals["values"])
