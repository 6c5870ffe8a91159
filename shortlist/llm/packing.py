"""Pack related documents into training sequences using BM25 retrieval.

Each document first fills as many full windows as it can. The remainders of all documents need a known number of
additional windows. Half of these are seeded with the remainders of the longest documents, and the others later with
unassigned remainders. Each window is then filled with its seed's top-scoring unassigned neighbours from the whole
corpus (see `claims`). Unclaimed tokens are split across the remaining gaps, so every sequence but the last is full.

The same steps run regardless of corpus size. The driver collects only a histogram of document lengths.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.sql import exprs
from shortlist.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    split_batches_by_bytes,
    split_by_size,
)
from shortlist.llm.bm25 import ShardedIndex, most_frequent_terms
from shortlist.llm.claims import MAX_COPIES, claim_neighbours
from shortlist.llm.tables import broadcast_model, select_id_and_text
from shortlist.llm.tokens import TokenEncoder, Vocabulary
from shortlist.sources.storage import materialize, eager_shuffle_cleanup

_ENCODING_BYTES, _TOKENS_AT_ONCE = 2**22, 2**19

_MAX_SHARD_BYTES = 2**27

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "similarity double, ids binary"
)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing. Each sequence holds `window` tokens, and each document ends with `end_id`.

    Windows are seeded in `waves` passes. In each pass, seeds with remaining capacity query the index for `rounds`
    rounds (`last_rounds` in the final pass). A query requests `depth` times as many neighbours as the average number
    of documents per window. If `last_rounds` is large enough, a gap remains only when no unassigned document matches
    the seed. Each index shard covers about `shard_bytes` of text; this does not affect the result.
    """

    window: int = 2048
    end_id: int = 1
    waves: int = 4
    rounds: int = 2
    last_rounds: int = 3
    depth: int = 8
    shard_bytes: int = 3 * 2**22

    def __post_init__(self):
        if (
            min(self.window, self.waves, self.depth, self.shard_bytes) <= 0
            or self.shard_bytes > _MAX_SHARD_BYTES
        ):
            raise ValueError(f"nothing can be packed with {self}")


def _measured(texts: DataFrame, vocabulary: Broadcast, window: int) -> DataFrame:
    """Deduplicate rows and count their tokens.

    Adds the duplicate count (`copies`), token count (`length`), remainder after full windows (`rest`), a hash (`draw`)
    and a row id (`row`). Row ids are spaced so that each copy can have its own.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(vocabulary.value)
        for batch in split_batches_by_bytes(batches, "text", _ENCODING_BYTES):
            lengths = np.diff(encoder.encode(batch["text"])[1]) + 1
            top_terms = most_frequent_terms(batch["text"])
            yield batch.append_column("length", pa.array(lengths)).append_column(
                "kind", pa.array(top_terms)
            )

    deduplicated = (
        texts.withColumn("text", F.make_valid_utf8("text"))
        .groupBy("doc_id", "text")
        .count()
    )
    with_lengths = deduplicated.mapInArrow(
        count_tokens,
        "doc_id bigint, text string, count bigint, length bigint, kind int",
    )
    return materialize(
        with_lengths.selectExpr(
            "*", f"explode(sequence(0, count - 1, {MAX_COPIES})) AS before"
        ).selectExpr(
            f"monotonically_increasing_id() * {MAX_COPIES} AS row",
            "* EXCEPT (count, before)",
            f"length % {window} AS rest",
            "bigint(octet_length(text)) + 1 AS size",
            f"least(count - before, {MAX_COPIES}) AS copies",
            "before = 0 AS counts",
            "xxhash64(doc_id, text, before) AS draw",
        )
    )


class _CorpusStats:
    """Corpus totals and the predicate for initial seeds, derived from a log-scale histogram of document lengths."""

    _LEVEL = "if(rest = 0, 1000000, floor(1024 * ln(length)))"
    _CHANCE = "pmod(draw, 1000000) / 1000000"

    def __init__(self, documents: DataFrame, window: int, first_share: float):
        aggs = (
            "sum(copies)",
            "sum(copies * size)",
            "sum(copies * rest)",
            "count_if(counts)",
            "sum(size * int(counts))",
        )
        histogram = documents.groupBy(F.expr(f"{self._LEVEL} AS level")).agg(
            *exprs(*aggs, f"min({self._CHANCE})")
        )
        columns = histogram.toArrow().sort_by([("level", "descending")]).columns
        bins, counts, sizes, remainders, distinct_counts, distinct_sizes, min_draws = (
            column.to_numpy() for column in columns
        )
        self.n_rows, self.n_distinct, self.distinct_bytes = (
            int(values.sum()) for values in (counts, distinct_counts, distinct_sizes)
        )
        if not self.n_rows:
            return
        self.n_windows = max(1, -(-int(remainders.sum()) // window))
        cumulative_seeds = np.cumsum(counts * (remainders > 0))
        n_seeds = math.ceil(first_share * self.n_windows)
        cutoff = min(np.searchsorted(cumulative_seeds, n_seeds), len(bins) - 1)
        fraction = min(
            1.0,
            max(
                min_draws[cutoff],
                1 - (cumulative_seeds[cutoff] - n_seeds) / counts[cutoff],
            ),
        )
        doc_bin = F.expr(self._LEVEL)
        draw = F.expr(self._CHANCE)
        self.is_seed: Column = (doc_bin > int(bins[cutoff])) | (
            doc_bin == int(bins[cutoff])
        ) & (draw <= float(fraction))
        self.seed_bytes = sizes[:cutoff].sum() + fraction * sizes[cutoff]
        self.other_bytes = sizes.sum() - self.seed_bytes


def _explode_copies(documents: DataFrame, count: str = "copies") -> DataFrame:
    """Repeat each row `count` times, giving each copy a `copy` index and its own `row` id and `draw` hash."""
    copies = documents.filter(f"{count} > 0").selectExpr(
        "*", f"explode(sequence(0, {count} - 1)) AS copy"
    )
    per_copy_exprs = {
        "row": "row + copy",
        "draw": "xxhash64(draw, copy)",
        "counts": "counts AND copy = 0",
    }
    return copies.withColumns(
        {name: F.expr(sql) for name, sql in per_copy_exprs.items()}
    )


def _build_index(
    documents: DataFrame, stats: _CorpusStats, settings: PackingSettings
) -> ShardedIndex:
    """Build the sharded BM25 index.

    Query blocks are range-partitioned by `kind` so that their texts share terms. Index shards are also partitioned
    by `rest` so that their remainders fit the same windows.
    """

    def partition_into_blocks(
        df: DataFrame, n_bytes: float, *range_cols: str
    ) -> DataFrame:
        partitioned = df.repartitionByRange(
            max(1, math.ceil(n_bytes / settings.shard_bytes)), *range_cols, "draw"
        )
        capacity_sql = (
            f"if(waits, {settings.window}, pmod(-length, {settings.window})) AS room"
        )
        passthrough_cols = (
            "size",
            "counts",
            "row",
            "draw",
            "copies",
            "copy",
            "rest",
            "waits",
            "kind",
        )
        return partitioned.selectExpr("text", *passthrough_cols, capacity_sql)

    flagged = documents.withColumn("waits", ~stats.is_seed)
    total_bytes = stats.seed_bytes + stats.other_bytes
    counted_once = flagged.withColumn("counts", F.expr("counts AND NOT waits"))
    queries = partition_into_blocks(
        _explode_copies(counted_once), total_bytes, "waits", "kind"
    )
    non_seeds = partition_into_blocks(
        flagged.filter("waits").selectExpr("*", "0L AS copy"),
        stats.other_bytes,
        "kind",
        "rest",
    )
    mean_size = stats.distinct_bytes / stats.n_distinct
    return ShardedIndex.build(
        queries, non_seeds, stats.n_distinct, mean_size, settings.shard_bytes
    )


def _with_prefix_sums(rows: DataFrame, n_rows: int, *columns: str) -> DataFrame:
    """Materialize `rows` with an exclusive prefix sum `<column>_before` per column, in an order determined by `draw`.

    Rows are hashed into about sqrt(`n_rows`) buckets, so only the bucket totals pass through a single task.
    """

    def prefix_sum(name: str, window: str) -> str:
        return f"coalesce(sum({name}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"

    bucketed = materialize(
        rows.selectExpr("*", f"pmod(draw, {math.isqrt(n_rows)}) AS bucket")
    )
    totals = bucketed.groupBy("bucket").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = totals.selectExpr(
        "bucket",
        *(f"{prefix_sum(name, 'ORDER BY bucket')} AS {name}_start" for name in columns),
    )
    bucket_window = "PARTITION BY bucket ORDER BY draw"
    sum_exprs = (
        f"{name}_start + {prefix_sum(name, bucket_window)} AS {name}_before"
        for name in columns
    )
    return materialize(
        bucketed.join(offsets, "bucket").selectExpr(*rows.columns, *sum_exprs)
    )


def _compute_token_positions(
    documents: DataFrame, claims: DataFrame, stats: _CorpusStats, window: int
) -> DataFrame:
    """Compute the global `position` of each token span, identified by its document `row`, `start` and `length`."""
    metadata = documents.select(
        "row",
        "draw",
        "counts",
        "copies",
        "length",
        "rest",
        stats.is_seed.alias("is_seed"),
    )
    sorted_claims_sql = (
        "sort_array(collect_list(struct(round, rank, row, rest, length, score))) AS all"
    )
    claims_by_seed = claims.groupBy("seed").agg(
        *exprs(sorted_claims_sql, "sum(length) AS filled")
    )
    runs = (
        _explode_copies(metadata)
        .withColumnRenamed("row", "seed")
        .join(claims_by_seed, "seed", "left")
        .selectExpr(
            "seed",
            "draw",
            "all",
            "if(is_seed, length, length - rest) AS head",
            "head + coalesce(filled, 0) AS own",
        )
    )
    runs = runs.filter("own > 0").selectExpr("*", f"pmod(-own, {window}) AS gap")
    runs = _with_prefix_sums(runs, stats.n_rows, "own", "gap")
    non_seeds = metadata.filter("NOT is_seed").join(
        claims.groupBy("row").agg(F.expr("sum(length) AS given")), "row", "left"
    )
    unclaimed = _explode_copies(
        non_seeds.selectExpr("*", "copies * rest - coalesce(given, 0) AS left"),
        "ceil(left / rest)",
    )
    fillers = unclaimed.selectExpr(
        "row", "draw", "least(rest, left - copy * rest) AS rest"
    )
    fillers = _with_prefix_sums(fillers, stats.n_rows, "rest")
    n_run_tokens, n_gap_tokens = runs.selectExpr("sum(own)", "sum(gap)").first()
    n_filler_tokens = fillers.selectExpr("coalesce(sum(rest), 0)").first()[0]

    # Once fillers are exhausted, later runs are contiguous. A remainder's start is relative to its document's end.
    runs = runs.selectExpr(
        "*", f"own_before + least(gap_before, {n_filler_tokens}) AS at"
    )
    heads = runs.selectExpr(
        "seed AS row",
        "0L AS start",
        "head AS length",
        "at AS position",
        "0d AS similarity",
    )
    claim_offset_sql = (
        "aggregate(slice(all, 1, place), 0L, (sum, other) -> sum + other.length)"
    )
    neighbours = runs.selectExpr("*", "posexplode(all) AS (place, it)").selectExpr(
        "it.row", "-it.rest", "it.length", f"at + head + {claim_offset_sql}", "it.score"
    )

    def explode_range_bins(rows: DataFrame, length_col: str) -> DataFrame:
        bounds_sql = f"{length_col}_before DIV {window}, ({length_col}_before + {length_col} - 1) DIV {window}"
        return rows.filter(f"{length_col} > 0").selectExpr(
            "*", f"explode(sequence({bounds_sql})) AS stretch"
        )

    overlaps = (
        explode_range_bins(runs, "gap")
        .join(explode_range_bins(fillers, "rest"), "stretch")
        .selectExpr(
            "*",
            "greatest(gap_before, rest_before) AS low",
            "least(gap_before + gap, rest_before + rest) AS high",
        )
    )
    gap_fills = overlaps.filter(f"low DIV {window} = stretch").selectExpr(
        "row",
        "low - rest_before - rest",
        "high - low",
        "at + own + low - gap_before",
        "0",
    )
    overflow = fillers.selectExpr(
        "*", f"greatest(rest_before, {n_gap_tokens}) AS low"
    ).selectExpr(
        "row",
        "low - rest_before - rest",
        "rest_before + rest - low",
        f"{n_run_tokens} + low",
        "0",
    )
    return heads.union(neighbours).union(gap_fills).union(overflow).filter("length > 0")


def _split_into_pieces(
    documents: pa.RecordBatch, encoder: TokenEncoder, settings: PackingSettings
) -> Iterator[pa.RecordBatch]:
    """Tokenize `documents` and yield the token spans in `places`, split at window boundaries."""
    window, (ids, offsets) = settings.window, encoder.encode(documents["text"])
    ids = np.insert(ids, offsets[1:], settings.end_id).astype("<u4")
    offsets = offsets + np.arange(len(offsets))
    start, length, position, similarity = (
        field.to_numpy() for field in documents["places"].flatten().flatten()
    )
    first_seq = position // window
    last_seq = (position + length - 1) // window
    span_idx = lengths_to_run_ids(last_seq - first_seq + 1)
    seq_ids = concat_ranges(first_seq, last_seq - first_seq + 1)
    doc_idx = pc.list_parent_indices(documents["places"]).to_numpy()[span_idx]
    piece_pos = np.maximum(position[span_idx], seq_ids * window)
    lengths = (
        np.minimum((position + length)[span_idx], (seq_ids + 1) * window) - piece_pos
    )
    doc_lengths = np.diff(offsets)[doc_idx]
    starts = start[span_idx] % doc_lengths + piece_pos - position[span_idx]
    for chunk in split_by_size(lengths, _TOKENS_AT_ONCE):
        tokens = ids[
            concat_ranges(offsets[doc_idx[chunk]] + starts[chunk], lengths[chunk])
        ]
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"].take(doc_idx[chunk]),
                "start": starts[chunk],
                "length": lengths[chunk],
                "doc_tokens": doc_lengths[chunk],
                "sequence_id": seq_ids[chunk],
                "offset": piece_pos[chunk] % window,
                "similarity": similarity[span_idx[chunk]],
                "ids": to_binary_array(tokens, lengths_to_offsets(lengths[chunk])),
            }
        )


def pack_related_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack all tokens of `docs` (`doc_id`, `text`) into sequences, returning one row per piece of a sequence.

    A piece is a span of `length` tokens beginning at `start` in document `doc_id`, which has `doc_tokens` tokens in
    total. It is placed at `offset` in `sequence_id`, and its `ids` are little-endian 32-bit integers. `similarity` is
    the document's BM25 score for the seed that claimed it, or 0 if unclaimed. Ties in length or score are broken by a
    row hash, so the result depends on the rows and settings, not on partitioning or the cluster.

    A null or empty text yields only the end token. A very long text is loaded in full by one task at a time and spans
    consecutive sequences. Every row is packed, including duplicates and rows with a null id. A seed never claims a
    duplicate of itself, or the same row twice. Empty input returns an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = broadcast_model(spark, Vocabulary.read(tokenizer_path))
    with eager_shuffle_cleanup(spark):
        documents = _measured(select_id_and_text(docs), vocabulary, settings.window)
        stats = _CorpusStats(
            documents, settings.window, first_share=0.5 if settings.waves > 1 else 1.0
        )
        if not stats.n_rows:
            return spark.createDataFrame([], _PIECE_SCHEMA)
        top_k = math.ceil(
            settings.depth * min(settings.window, stats.n_rows / stats.n_windows)
        )
        rounds = [settings.rounds] * (settings.waves - 1) + [settings.last_rounds]
        index = _build_index(documents, stats, settings)
        claims = claim_neighbours(
            index, stats.n_windows, settings.window, top_k, rounds
        )
        spans = _compute_token_positions(documents, claims, stats, settings.window)
        by_row = spans.groupBy(F.expr(f"row - row % {MAX_COPIES} AS row"))
        spans = materialize(
            by_row.agg(
                F.expr(
                    "collect_list(struct(start, length, position, similarity)) AS places"
                )
            )
        )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(vocabulary.value)
        for batch in split_batches_by_bytes(batches, "text", _ENCODING_BYTES):
            yield from _split_into_pieces(batch, encoder, settings)

    return (
        documents.select("row", "doc_id", "text")
        .join(spans, "row")
        .mapInArrow(split_documents, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one training-ready row per sequence: its token `ids`, and the `doc_ids` and `offsets` of its pieces."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS all")
    )
    ids_sql = "aggregate(all.ids, X'', (head, tail) -> concat(head, tail)) AS ids"
    return grouped.selectExpr(
        "sequence_id", ids_sql, "all.doc_id AS doc_ids", "all.offset AS offsets"
    )
