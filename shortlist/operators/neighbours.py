"""Distributed exact nearest-neighbour search between query vectors and item vectors.

Both sides have the columns `id` and `vector` and are hash-partitioned into blocks of bounded size. A tile pairs one
query block with one item block and is processed by one task, which holds the items in memory and streams the queries.
Each tile emits only its top k items per query, and these partial lists are merged. Query-item pairs are never
materialized as rows, and neither side has to fit on one machine.

Results have one row per query: `id`, `neighbours` and `distances`, with each list sorted by distance, then item id.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shortlist.functions.sql import array_of, exprs
from shortlist.operators.distances import Metric, keep_nearest, search_tile

# Approximate maximum number of lists per query combined in one merge.
_MERGE_FAN_IN = 64

# Minimum number of queries that justifies a separate task.
MIN_QUERIES_PER_TILE = 256

# Maximum number of query batches per tile. They all share one copy of the tile's items.
_BATCHES_PER_TILE = 32

# Takes a tile's queries and items, `k` and a `metric`, and returns a neighbour list per query.
TileSearch = Callable[..., pa.Table]


@dataclass(frozen=True)
class TileSize:
    """The number of queries and of item vector elements that a task holds in memory."""

    queries: int = 8192
    item_values: int = 2**23


@dataclass(frozen=True)
class _Layout:
    """The number of query blocks (`heights`) and item blocks (`widths`) in each cell."""

    heights: list[int]
    widths: list[int]
    tasks: int

    @classmethod
    def measure(cls, queries: DataFrame, items: DataFrame, size: TileSize) -> "_Layout":
        row_sizes = queries.selectExpr(
            "cell", "1 AS queries", "0 AS values"
        ).unionByName(
            items.selectExpr("cell", "0 AS queries", "size(vector) AS values")
        )
        totals = (
            row_sizes.groupBy("cell")
            .agg(*exprs("sum(queries)", "sum(values)"))
            .collect()
        )
        by_cell = {cell: sizes for cell, *sizes in totals}
        query_counts, value_counts = zip(
            *(by_cell.get(cell, (0, 0)) for cell in range(max(by_cell, default=0) + 1))
        )
        widths = [max(1, math.ceil(n / size.item_values)) for n in value_counts]
        # Use the largest tile size that gives every core the same number of tiles.
        n_query_copies = sum(
            count * width for count, width in zip(query_counts, widths)
        )
        cores = queries.sparkSession.sparkContext.defaultParallelism
        batches_per_core = max(1, math.ceil(n_query_copies / (cores * size.queries)))
        tiles_per_core = max(
            min(2, batches_per_core), math.ceil(batches_per_core / _BATCHES_PER_TILE)
        )
        per_tile = max(
            min(MIN_QUERIES_PER_TILE, size.queries),
            math.ceil(n_query_copies / (cores * tiles_per_core)),
        )
        heights = [max(1, math.ceil(n / per_tile)) for n in query_counts]
        n_tiles = sum(height * width for height, width in zip(heights, widths))
        return cls(
            heights,
            widths,
            min(
                n_tiles, max(1, math.ceil(n_query_copies / min(per_tile, size.queries)))
            ),
        )

    @property
    def height(self) -> str:
        return f"{array_of(self.heights)}[cell]"

    @property
    def width(self) -> str:
        return f"{array_of(self.widths)}[cell]"

    def with_tile(self, side: DataFrame, name: str) -> DataFrame:
        """Return each row's `tile` id and the row, including `tile`, packed into the struct column `name`."""
        offsets = [
            0,
            *accumulate(
                height * width for height, width in zip(self.heights, self.widths)
            ),
        ]
        tile_expr = f"{array_of(offsets)}[cell] + query_block * {self.width} + item_block AS tile"
        tiled = side.selectExpr("* EXCEPT (cell, query_block, item_block)", tile_expr)
        return tiled.selectExpr("tile", f"struct(*) AS {name}")


def _blank(row: StructType) -> Column:
    """Build a placeholder struct with empty arrays for array fields and nulls for the rest.

    Null arrays are avoided because Spark is very slow to pass long runs of them to Python.
    """
    values = (
        (F.array() if isinstance(field.dataType, ArrayType) else F.lit(None)).cast(
            field.dataType
        )
        for field in row
    )
    return F.struct(*(value.alias(name) for value, name in zip(values, row.names)))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        tiles = pc.run_end_encode(batch["tile"])
        for tile, (start, stop) in zip(
            tiles.values.to_pylist(), pairwise([0, *tiles.run_ends.to_pylist()])
        ):
            yield tile, batch[start:stop]


def _compare_tile_batches(
    batches: Iterator[pa.RecordBatch], compare: Callable, at_once: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each tile's items, which must come first, and compare its queries with them in batches of `at_once`."""

    def to_table(chunks: list[pa.StructArray]) -> pa.Table:
        return pa.Table.from_batches(map(pa.RecordBatch.from_struct_array, chunks))

    for _, tile_batches in groupby(_runs(batches), itemgetter(0)):
        items, query_buffer = [], []
        for _, batch in tile_batches:
            n_items = batch["is_query"].false_count
            if n_items or not items:
                items.append(batch["item"][:n_items])
            if n_items < len(batch):
                query_buffer.append(batch["query"][n_items:])
            while sum(map(len, query_buffer)) >= at_once:
                queries = pa.concat_arrays(query_buffer)
                query_buffer = [queries[at_once:]]
                yield from compare(
                    to_table([queries[:at_once]]), to_table(items)
                ).to_batches()
        if sum(map(len, query_buffer)):
            yield from compare(to_table(query_buffer), to_table(items)).to_batches()


def each_tile(
    queries: DataFrame,
    items: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    size: TileSize = TileSize(),
    exclude: DataFrame | None = None,
) -> tuple[DataFrame, list[int]]:
    """Co-partition queries and items with the same `cell`, a small integer, and apply `compare` to each tile.

    Large cells are split into multiple tiles. Returns the results and the number of item blocks per cell, which is
    also the number of tiles each query in that cell is replicated to.
    """
    layout = _Layout.measure(queries, items, size)
    queries = queries.selectExpr("*", f"pmod(hash(id), {layout.height}) AS query_block")
    queries = queries.selectExpr(
        "*", f"explode(sequence(0, {layout.width} - 1)) AS item_block"
    )
    items = items.selectExpr("*", f"pmod(hash(id), {layout.width}) AS item_block")
    items = items.selectExpr(
        "*", f"explode(sequence(0, {layout.height} - 1)) AS query_block"
    )
    if exclude is not None:
        # Each copy of a query carries only the exclusions in its tile's item block.
        blocks = exclude.groupBy(
            "id", "cell", F.expr(f"pmod(hash(item), {layout.width}) AS item_block")
        )
        excluded = blocks.agg(F.expr("collect_set(item) AS excluded"))
        queries = queries.join(excluded, ["id", "cell", "item_block"], "left")
        queries = queries.withColumn("excluded", F.coalesce("excluded", F.array()))
    queries = layout.with_tile(queries, "query")
    items = layout.with_tile(items, "item")
    query_rows = queries.withColumns(
        {"item": _blank(items.schema["item"].dataType), "is_query": F.lit(True)}
    )
    item_rows = items.withColumns(
        {"query": _blank(queries.schema["query"].dataType), "is_query": F.lit(False)}
    )
    tiles = (
        query_rows.unionByName(item_rows)
        .repartitionById(layout.tasks, "tile")
        .sortWithinPartitions("tile", "is_query")
    )
    return (
        tiles.mapInArrow(
            partial(_compare_tile_batches, compare=compare, at_once=size.queries),
            schema,
        ),
        layout.widths,
    )


def neighbour_lists_schema(queries: DataFrame, items: DataFrame) -> str:
    """Return the DDL schema of the per-tile neighbour lists before merging."""
    query_id_type, item_id_type = (
        side.schema["id"].dataType.simpleString() for side in (queries, items)
    )
    return f"id {query_id_type}, neighbours array<{item_id_type}>, distances array<double>, tile int"


def search_tiles(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    metric: Metric,
    size: TileSize,
    exclude: DataFrame | None = None,
    search: TileSearch = search_tile,
) -> tuple[DataFrame, list[int]]:
    """Return the per-tile neighbour lists and the number of lists per query for each cell.

    If a query has a `bound`, items beyond that distance are omitted.
    """
    return each_tile(
        queries,
        items,
        partial(search, k=k, metric=metric),
        neighbour_lists_schema(queries, items),
        size,
        exclude,
    )


def with_empty_neighbours(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Add empty `neighbours` and `distances` arrays to `queries`, using the id type of `items`."""
    id_type = items.schema["id"].dataType.simpleString()
    return queries.selectExpr(
        "*",
        f"array()::array<{id_type}> AS neighbours",
        "array()::array<double> AS distances",
    )


def merge_neighbour_lists(
    results: DataFrame, lists_per_query: int, k: int
) -> DataFrame:
    """Merge per-tile neighbour lists into one per query, using tree aggregation to keep each group small."""
    schema = results.schema
    while lists_per_query > 1:
        lists_per_query = math.ceil(lists_per_query / _MERGE_FAN_IN)
        groups = results.groupBy(
            "id", F.expr(f"pmod(hash(tile), {lists_per_query}) AS tile")
        )
        combined = groups.agg(
            F.expr("collect_list(struct(neighbours, distances)) AS lists")
        ).selectExpr(
            "id",
            "flatten(lists.neighbours) AS neighbours",
            "flatten(lists.distances) AS distances",
            "tile",
        )
        results = combined.mapInArrow(partial(keep_nearest, k=k), schema)
    return results.drop("tile")


def search_cells(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    metric: Metric,
    size: TileSize = TileSize(),
    exclude: DataFrame | None = None,
    search: TileSearch = search_tile,
) -> DataFrame:
    """Return each query's `k` nearest items within the same `cell`."""
    tile_results, block_counts = search_tiles(
        queries, items, k, metric, size, exclude, search
    )
    return merge_neighbour_lists(tile_results, max(block_counts), k)


def exact_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    metric: Metric,
    size: TileSize = TileSize(),
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return each query's `k` nearest neighbours among all items, skipping the (`id`, `item`) pairs in `exclude`."""
    queries = queries.selectExpr("*", "0 AS cell")
    items = items.selectExpr("*", "0 AS cell")
    if exclude is not None:
        exclude = exclude.selectExpr("*", "0 AS cell")
    return search_cells(queries, items, k, metric, size, exclude)
