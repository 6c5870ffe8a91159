"""Pair scoring and user vectors computed from a stored matrix factorization."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs
from shortlist.functions.vectors import to_matrix, weighted_sum
from shortlist.operators.joins import lookup_join
from shortlist.operators.neighbours import TileSize, each_tile
from shortlist.sources.storage import materialize

# Vacancies are hashed into cells, so target only this fraction of a tile to leave headroom for uneven cells.
_CELL_FILL_FACTOR = 0.9

_PAIRS_PER_BATCH = 2**14

# Called with a batch of scored pairs and two row-aligned matrices: the user vectors and the vacancy vectors.
PairMapper = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


def _score_tile_pairs(
    users: pa.Table, vacancies: pa.Table, mapper: PairMapper
) -> pa.Table:
    if not len(vacancies):
        return pa.table({})
    pair_lists = users["pairs"].combine_chunks()
    results = []
    pairs = pa.RecordBatch.from_struct_array(pair_lists.flatten())
    vacancy_idx = pc.index_in(pairs["vacancy_id"], vacancies["id"].combine_chunks())
    user_idx = (
        pc.list_parent_indices(pair_lists).filter(vacancy_idx.is_valid()).to_numpy()
    )
    pairs, vacancy_idx, user_ids = (
        pairs.filter(vacancy_idx.is_valid()),
        vacancy_idx.drop_null().to_numpy(),
        users["id"].combine_chunks(),
    )
    user_matrix = to_matrix(users["vector"], np.float64)
    vacancy_matrix = to_matrix(vacancies["vector"], np.float64)
    for batch_slice in (
        slice(start, start + _PAIRS_PER_BATCH)
        for start in range(0, len(pairs), _PAIRS_PER_BATCH)
    ):
        user_vectors = user_matrix[user_idx[batch_slice]]
        vacancy_vectors = vacancy_matrix[vacancy_idx[batch_slice]]
        # Sum the products sequentially so that identical vectors get identical scores regardless of row position.
        scores = 0.0 + np.cumsum(user_vectors * vacancy_vectors, axis=1)[:, -1]
        batch = pairs[batch_slice].append_column(
            "user_id", user_ids.take(user_idx[batch_slice])
        )
        results.append(
            mapper(
                batch.append_column("score", pa.array(scores)),
                user_vectors,
                vacancy_vectors,
            )
        )
    return pa.Table.from_batches(results) if results else pa.table({})


def map_scored_pairs(
    pairs: DataFrame,
    user_factors: DataFrame,
    vacancy_factors: DataFrame,
    mapper: PairMapper,
    schema: str,
    tile_size: TileSize = TileSize(),
) -> DataFrame:
    """Add the dot product as `score` to the distinct `pairs` that have both vectors, then apply `mapper` in batches.

    Vacancies are hash-partitioned into cells that fit in a task's memory. Each user vector is sent to a cell once, with
    all of that user's pairs in the cell, which avoids shuffling a vector per pair.
    """
    vacancies = vacancy_factors.toDF("vacancy_id", "vector")
    n_values = vacancies.selectExpr("coalesce(sum(size(vector)), 0)").first()[0]
    cell = F.expr(
        f"int(pmod(xxhash64(vacancy_id), {math.floor(n_values / (_CELL_FILL_FACTOR * tile_size.item_values)) + 1}))"
    )
    pairs_agg = F.collect_set(F.struct(*pairs.drop("user_id").columns)).alias("pairs")
    pairs_by_cell = materialize(
        pairs.groupBy("user_id", cell.alias("cell")).agg(pairs_agg)
    )
    users = lookup_join(
        pairs_by_cell, user_factors.toDF("user_id", "vector"), "user_id"
    ).withColumnRenamed("user_id", "id")
    items = vacancies.withColumn("cell", cell).withColumnRenamed("vacancy_id", "id")
    return each_tile(
        users,
        items,
        lambda user_block, item_block: _score_tile_pairs(
            user_block, item_block, mapper
        ),
        schema,
        tile_size,
    )[0]


def score_pairs(
    pairs: DataFrame,
    user_factors: DataFrame,
    vacancy_factors: DataFrame,
    tile_size: TileSize = TileSize(),
) -> DataFrame:
    """Return the distinct pairs that have both vectors, with their dot product as `score`."""
    schema = f"{pairs.drop('user_id').schema.toDDL()}, user_id string, score double"
    return map_scored_pairs(
        pairs,
        user_factors,
        vacancy_factors,
        lambda scored, *_: scored,
        schema,
        tile_size,
    )


def sum_history_factors(
    histories: DataFrame, vacancy_factors: DataFrame, dim: int
) -> DataFrame:
    """Sum the factors of each user's `vacancy_ids` into `vector`, and count the entries with factors as `n_vectors`.

    The `vacancy_ids` arrays are expected to be short.
    """
    exploded = histories.selectExpr(
        "user_id", "posexplode(vacancy_ids) AS (pos, vacancy_id)"
    )
    # Collect and sort the terms instead of summing in arrival order, so the sum is deterministic across runs.
    user_terms = (
        lookup_join(exploded, vacancy_factors, "vacancy_id", "left")
        .groupBy("user_id")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(pos, vacancy_id, 1 AS weight, factors AS vector))) AS terms",
                "int(count(factors)) AS n_vectors",
            )
        )
    )
    vector = weighted_sum("filter(terms, term -> term.vector IS NOT NULL)", dim)
    return user_terms.select(
        "user_id",
        F.expr("terms.vacancy_id AS vacancy_ids"),
        "n_vectors",
        vector.alias("vector"),
    )
