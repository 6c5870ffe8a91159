"""Exact row numbering for data too large to sort in one task.

`row_number()` sorts a whole group in one task. Here the rows are range-partitioned on the full sort key,
which spreads a large group across partitions. A row's number is its position among its group's rows in that partition
plus the count of the group's rows in earlier partitions. Positions are materialized first, so they stay consistent
with the counts if tasks are retried.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import array_of, exprs
from shortlist.sources.storage import materialize

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def _add_partition_positions(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_expr = (
        f"monotonically_increasing_id() & {2**_ROW_OFFSET_BITS - 1} AS _place"
    )
    return ordered.selectExpr("*", "spark_partition_id() AS _part", position_expr)


def _positions_within_runs(groups: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each value's 0-based position in its run of equal values, avoiding the shuffle a window would need."""
    prev_value, run_length = None, 0
    for batch in groups:
        values = batch.to_numpy()
        indices = np.arange(len(batch))
        run_starts = np.where(
            np.append(True, values[1:] != values[:-1]), indices, -run_length
        )
        run_starts[0] = -run_length if values[0] == prev_value else 0
        positions = indices - np.maximum.accumulate(run_starts)
        prev_value = values[-1]
        run_length = positions[-1] + 1
        yield pa.array(positions)


def number_rows_by_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a 0-based row number within each group as `output_col`. Rows that tie in `order` share a partition.

    The rows are shuffled once. Only the first group of a partition can have rows in earlier partitions.
    """
    grouped = _add_partition_positions(df, [*by, *order]).withColumn(
        "_group", F.xxhash64(*by, *map(F.isnull, by))
    )
    run_position_udf = F.arrow_udf(
        _positions_within_runs, "bigint"
    ).asNondeterministic()
    indexed = materialize(grouped.withColumn("_own", run_position_udf("_group")))
    boundary_aggs = exprs(
        "min_by(_group, _place)",
        "max_by(_group, _place)",
        "max_by(_own, _place) + 1",
        "count(*)",
    )
    partition_stats = sorted(indexed.groupBy("_part").agg(*boundary_aggs).collect())
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    prev_group = None
    running_count = 0
    for part_id, first_group, last_group, last_group_size, n_rows in partition_stats:
        offsets[part_id] = running_count if first_group == prev_group else 0
        prev_group = last_group
        running_count = last_group_size + (
            offsets[part_id] if last_group_size == n_rows else 0
        )
    return indexed.selectExpr(
        *df.columns,
        f"_own + if(_own = _place, {array_of(offsets)}[_part], 0) AS {output_col}",
    )


def number_rows(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add a global 0-based row number as `output_col`. Return the DataFrame and its row count."""
    indexed = materialize(_add_partition_positions(df, order))
    row_counts = dict(
        indexed.groupBy("_part").count().collect()
    )  # one row per partition
    offsets = [
        0,
        *accumulate(
            row_counts.get(part_id, 0)
            for part_id in range(max(row_counts, default=0) + 1)
        ),
    ]
    return (
        indexed.select(
            *df.columns, F.expr(f"_place + {array_of(offsets)}[_part] AS {output_col}")
        ),
        offsets[-1],
    )


def dense_index(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return the distinct values of `key` with a contiguous 0-based index assigned in ascending order."""
    return number_rows(df.select(key).distinct(), [key], output_col)[0]
