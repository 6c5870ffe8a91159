"""Fill context windows in parallel with the unused BM25 neighbours of their seed documents.

In each round, every seed with remaining capacity queries all shards of the index for the best unused documents that
fit, and the per-shard results are merged. Each document is assigned to the seed that ranks it highest, and each seed
accepts its documents in rank order while it has capacity. In the next round only a quarter of a document needs to fit,
and so on. Such a document is split, and its remainder stays available.

Windows are opened in waves. Later seeds are sampled from the documents that are still unused, so a language or topic
that earlier seeds did not cover gets its own seeds.

The search is exact, so its cost grows with the number of seeds times the number of other documents. The number of
rounds does not grow, and the only state carried between rounds is a materialized table of assignments.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.llm.batches import (
    lookup_sorted,
    lengths_to_run_ids,
    concat_ranges,
    run_offsets,
    split_by_size,
)
from shortlist.llm.bm25 import (
    SCORE_UNIT,
    QueryBatch,
    Shard,
    ShardedIndex,
    select_top_candidates,
    iter_stored_blocks,
)
from shortlist.llm.words import chain
from shortlist.operators.numbering import number_rows
from shortlist.operators.topk import top_rows
from shortlist.sources.storage import materialize

# The index keys of a seed and a document, plus the attributes of each that downstream steps need.
_MATCH_COLUMN_TYPES = dict.fromkeys(
    ["query", "seed", "room", "document", "row", "rest", "left"], "bigint"
)
_MATCH_COLUMN_TYPES |= {"score": "float", "luck": "bigint"}
_ASSIGNMENT_SCHEMA = (
    "query bigint, seed bigint, round int, "
    "rank int, document bigint, row bigint, rest bigint, score float, length bigint"
)

# Maximum number of duplicate rows per indexed document, so large duplicate groups can be spread across tasks.
MAX_COPIES = 2**9

# Blocks with few active seeds are combined into batches of about this many seeds to query a shard.
_SEED_BATCH_SIZE = 2**11

# The document length limit grows by this factor with each round of a wave, until it is effectively unbounded.
_STRETCH, _ANY_LENGTH = 4, 2**30

_FILL_TO_CAPACITY_SQL = """aggregate(
    awards,
    struct(room, slice(array(struct(awards[0] AS award, room AS length)), 1, 0) AS taken),
    (own, award) -> if(award.rest > award.stretch * own.room, own, struct(
        greatest(own.room - award.rest, 0) AS room,
        array_append(own.taken, struct(award AS award, least(award.rest, own.room) AS length)) AS taken
    ))
).taken"""


def _count_assigned_tokens(
    rows: pa.RecordBatch, taken: pa.Table, side: str
) -> np.ndarray:
    """Count the tokens that each row of a block has received as a `query` or contributed as a `document`."""
    matched, row_ids = lookup_sorted(rows["key"].to_numpy(), taken[side].to_numpy())
    return np.bincount(row_ids, taken["length"].to_numpy()[matched], len(rows)).astype(
        np.int64
    )


def _with_columns(rows: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(rows.column_names, rows.columns)) | columns)


class _TopKMatches:
    """The running top `depth` documents in `pool` for each of the `seeds`, which must be sorted by key.

    Ties are broken by a hash of the pair, so seeds that match the same duplicates don't all select the same one.
    """

    def __init__(
        self,
        seeds: pa.RecordBatch,
        queries: QueryBatch,
        pool: pa.RecordBatch,
        taken: pa.Table,
        depth: int,
    ):
        self._seeds = seeds
        self._queries = queries
        self._pool = pool
        self._depth = depth
        self._draws = [
            side["draw"].to_numpy().view(np.uint64) for side in (seeds, pool)
        ]
        self._floors = np.ones(len(seeds), np.float32)
        # Exclude pairs that are already assigned, so a seed is not matched with a duplicated document twice.
        matched, seed_ids = lookup_sorted(
            seeds["key"].to_numpy(), taken["query"].to_numpy()
        )
        doc_ids = (
            pc.index_in(taken["document"].take(matched), pool["key"])
            .fill_null(-1)
            .to_numpy()
        )
        self._barred = np.sort((seed_ids << 32 | doc_ids)[doc_ids >= 0])
        self._entries = self._best(*np.empty((2, 0), np.int64), np.empty(0, np.float32))

    def _best(
        self, seed_ids: np.ndarray, documents: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        tiebreakers = chain(self._draws[0][seed_ids], self._draws[1][documents]).view(
            np.int64
        )
        order = np.lexsort((tiebreakers, -scores, seed_ids))
        order = np.delete(
            order,
            lookup_sorted(self._barred, seed_ids[order] << 32 | documents[order])[0],
        )
        offsets = run_offsets(seed_ids[order])
        top_k = order[
            concat_ranges(offsets[:-1], np.diff(offsets).clip(max=self._depth))
        ]
        return seed_ids[top_k], documents[top_k], scores[top_k], tiebreakers[top_k]

    def _hopeful(
        self, shard: Shard, seed_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the seeds whose top-k this shard could change, with their scores. Duplicate seeds are scored once."""
        text_offsets = run_offsets(
            (self._seeds["row"].to_numpy() - self._seeds["copy"].to_numpy())[seed_ids]
        )
        for chunk, scores in (
            shard.scores(self._queries, seed_ids[text_offsets[:-1]])
            if len(seed_ids)
            else ()
        ):
            chunk_seeds = seed_ids[text_offsets[chunk.start] : text_offsets[chunk.stop]]
            rows = lengths_to_run_ids(np.diff(text_offsets)[chunk])
            eligible = np.flatnonzero(
                scores.max(axis=1)[rows] >= self._floors[chunk_seeds]
            )
            for start in range(0, len(eligible), len(scores)):
                yield chunk_seeds[
                    batch := eligible[start : start + len(scores)]
                ], scores[rows[batch]]

    def ask(self, shard: Shard, pool_offset: int, stretch: int) -> None:
        """Update each seed's top-k from `shard`, whose documents start at `pool_offset` in the pool."""
        max_lengths = stretch * self._seeds["room"].to_numpy()
        lengths = self._pool["rest"].to_numpy()[pool_offset:][: shard.width]
        candidates = [self._entries[:3]]
        min_scores = self._floors
        for seed_ids, scores in self._hopeful(
            shard,
            np.flatnonzero(
                (max_lengths >= lengths.min()) & (min_scores <= shard.greatest)
            ),
        ):
            constrained = np.flatnonzero(max_lengths[seed_ids] < lengths.max())
            scores[constrained] *= lengths <= max_lengths[seed_ids[constrained], None]
            rows, columns = select_top_candidates(
                scores, min_scores[seed_ids], self._depth
            )
            candidates.append(
                self._best(
                    seed_ids[rows], pool_offset + columns, scores[rows, columns]
                )[:3]
            )
        seed_ids, _, scores, _ = self._entries = self._best(
            *map(np.concatenate, zip(*candidates))
        )
        offsets = run_offsets(seed_ids)
        kth_indices = offsets[1:][np.diff(offsets) == self._depth] - 1
        min_scores[seed_ids[kth_indices]] = scores[kth_indices]

    def matches(self) -> pa.RecordBatch:
        seed_ids, doc_ids, scores, tiebreakers = self._entries
        seeds = self._seeds.select(["key", "row", "room"]).take(seed_ids)
        docs = self._pool.select(["key", "row", "rest", "copies"]).take(doc_ids)
        return pa.record_batch(
            [
                *seeds.columns,
                *docs.columns,
                scores * np.float32(SCORE_UNIT),
                tiebreakers,
            ],
            list(_MATCH_COLUMN_TYPES),
        )


def _with_remaining_copies(rows: pa.RecordBatch, taken: pa.Table) -> pa.RecordBatch:
    """Update each document's available `copies`. The remainder (`rest`) of a split copy is used before the others."""
    lengths = rows["rest"].to_numpy()
    remaining = rows["copies"].to_numpy() * lengths - _count_assigned_tokens(
        rows, taken, "document"
    )
    return _with_columns(
        rows,
        rest=(remaining - 1) % lengths + 1,
        copies=np.where(remaining % lengths, 1, remaining // lengths),
    )


def _with_remaining_capacity(rows: pa.RecordBatch, taken: pa.Table) -> pa.RecordBatch:
    """Set `room` to each query's remaining capacity, or to 0 for a reserve query that is not yet a seed."""
    n_assigned = _count_assigned_tokens(rows, taken, "query")
    is_reserve = rows["waits"].to_numpy(zero_copy_only=False)
    return _with_columns(
        rows,
        room=np.where(
            is_reserve & (n_assigned == 0), 0, rows["room"].to_numpy() - n_assigned
        ),
    )


def _match_tile(tile: pa.Table, taken: pa.Table, depth: int, stretch: int) -> pa.Table:
    def iter_active_blocks(
        is_query: bool, update: Callable, count_col: str
    ) -> Iterator[tuple[pa.RecordBatch, tuple]]:
        for rows, packet in iter_stored_blocks(tile, is_query):
            if (
                is_active := (rows := update(rows, taken))[count_col].to_numpy() > 0
            ).any():
                yield rows.filter(is_active), (packet, is_active)

    shards = list(iter_active_blocks(False, _with_remaining_copies, "copies"))
    blocks = list(iter_active_blocks(True, _with_remaining_capacity, "room"))
    if not (shards and blocks):
        return pa.table({})
    pool = pa.concat_batches([rows for rows, _ in shards])
    collectors = []
    pool_offset = 0
    for chunk in split_by_size([len(seeds) for seeds, _ in blocks], _SEED_BATCH_SIZE):
        seeds, packed = zip(*reversed(blocks[chunk]))
        collectors.append(
            _TopKMatches(
                pa.concat_batches(seeds), QueryBatch(packed), pool, taken, depth
            )
        )
    for shard in (Shard(*packed) for _, packed in shards):
        for collector in collectors:
            collector.ask(shard, pool_offset, stretch)
        pool_offset += shard.width
    return pa.Table.from_batches(collector.matches() for collector in collectors)


def neighbour_lists(
    index: ShardedIndex, taken: DataFrame, depth: int, stretch: int
) -> DataFrame:
    """Return each seed's top `depth` unassigned documents that fit `stretch` times its capacity, with their `rank`."""
    search = partial(_match_tile, depth=depth, stretch=stretch)
    schema = ", ".join(map(" ".join, _MATCH_COLUMN_TYPES.items()))
    merge_top_k = partial(top_rows, by="query", order="score DESC, luck", k=depth)
    return index.each_tile(
        taken.select("query", "document", "length"), search, schema, merge_top_k
    )


def _assign_copies(
    index: ShardedIndex, taken: DataFrame, depth: int, stretch: int
) -> DataFrame:
    """Assign each remaining copy of a document to one seed. Only the top-ranked seed may split the document."""
    neighbours = neighbour_lists(index, taken, depth, stretch).withColumnRenamed(
        "rank", "choice"
    )
    candidates = top_rows(
        neighbours, "document", "choice, score DESC, luck", MAX_COPIES
    ).filter("rank <= left")
    struct_sql = f"struct(choice AS rank, document, row, rest, score, if(rank = 1, {stretch}, 1) AS stretch)"
    by_seed = candidates.groupBy("query", "seed", "room").agg(
        F.expr(f"sort_array(collect_list({struct_sql})) AS awards")
    )
    accepted = by_seed.selectExpr("query", "seed", f"inline({_FILL_TO_CAPACITY_SQL})")
    return accepted.select("query", "seed", "award.*", "length").drop("stretch")


def _get_unused_copies(reserve: DataFrame, taken: DataFrame) -> DataFrame:
    """Materialize the copies in `reserve` that have no assigned tokens."""
    assigned_tokens = taken.groupBy("document").agg(F.expr("sum(length) AS given"))
    candidates = reserve.join(taken, "query", "left_anti").join(
        assigned_tokens, "document", "left"
    )
    return materialize(
        candidates.filter("(copy + 1) * rest <= copies * rest - coalesce(given, 0)")
    )


def _count_unseeded_tokens(unused: DataFrame, rows: DataFrame, taken: DataFrame) -> int:
    """Count the tokens in `unused` documents whose `kind` has no seed."""
    queries = rows.filter("is_query").selectExpr("key AS query", "waits", "kind")
    seeds = queries.filter("NOT waits").union(queries.join(taken, "query", "left_semi"))
    by_kind = unused.groupBy("kind").agg(F.sum("rest").alias("tokens"))
    unseeded = by_kind.join(seeds.select("kind").distinct(), "kind", "left_anti")
    return unseeded.selectExpr("coalesce(sum(tokens), 0)").first()[0]


def _open_windows(unused: DataFrame, n_windows: int) -> DataFrame:
    """Sample `n_windows` of the `unused` documents as new seeds, and assign each to its own window."""
    sampled = number_rows(unused, [F.xxhash64("draw")], "place")[0].filter(
        F.col("place") < n_windows
    )
    return sampled.selectExpr(
        "query",
        "seed",
        "0 AS rank",
        "document",
        "row",
        "rest",
        "0f AS score",
        "rest AS length",
    )


def claim_neighbours(
    index: ShardedIndex, n_windows: int, window: int, depth: int, rounds: list[int]
) -> DataFrame:
    """Assign documents to seeds, and return the assignments with their `round`, `rank` and `score`.

    Each assignment gives a `seed` the first `length` tokens of the remainder (`rest`) of a `row`.

    Queries in `index` carry their window capacity (`room`), and documents their number of `copies`. Both have a hash
    (`draw`) and a `kind`. A query with `waits` set is a reserve `copy` of a document and becomes a seed only if sampled.

    `rounds` lists the number of rounds in each wave. Each wave after the first opens half of the windows still needed
    to reach `n_windows`, and the last opens all of them. The spare capacity of earlier seeds is of no use to dissimilar
    texts, so the last wave opens at least enough windows of `window` tokens for the kinds that have no seed.
    """
    rows = index.blocks.selectExpr("is_query", "inline(rows)")
    reserve_queries = rows.filter("is_query AND waits").selectExpr(
        "key AS query", "row AS seed", "draw", "copy", "kind"
    )
    documents = rows.filter("NOT is_query").selectExpr(
        "key AS document", "row", "rest", "copies"
    )
    reserve = materialize(reserve_queries.join(documents, F.expr("seed - copy = row")))
    n_missing = n_windows - rows.filter("is_query AND NOT waits AND room > 0").count()
    taken = index.blocks.sparkSession.createDataFrame([], _ASSIGNMENT_SCHEMA).limit(0)
    round_id = 0
    for wave, n_rounds in enumerate(rounds):
        if wave and n_missing > 0:
            unused = _get_unused_copies(reserve, taken)
            n_to_open = n_missing // 2
            if wave == len(rounds) - 1:
                n_to_open = max(
                    n_missing, _count_unseeded_tokens(unused, rows, taken) // window
                )
            opened = _open_windows(unused, n_to_open)
            taken = taken.unionByName(opened.withColumn("round", F.lit(round_id)))
            n_missing = n_missing - opened.count()
        for stretch in (min(_STRETCH**step, _ANY_LENGTH) for step in range(n_rounds)):
            assigned = materialize(_assign_copies(index, taken, depth, stretch))
            taken = taken.unionByName(assigned.withColumn("round", F.lit(round_id)))
            round_id = round_id + 1
            if stretch == _ANY_LENGTH and assigned.isEmpty():
                break
    return taken
