"""A sharded BM25 inverted index, searched by blocks of queries using all their terms.

Documents and queries are indexed block by block. The blocks' terms are hash-partitioned to compute exact document
frequencies and to assign IDs to the terms that a query shares with another document; no other term affects a score.
Search runs in tiles, each pairing some query blocks with some shards, so a frequent term is spread over all shards and
the query-document cross product is never materialized as rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.llm.batches import (
    SLICE_BYTES,
    from_binary_array,
    lookup_sorted,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    row_sizes,
    run_offsets,
    split_batches_by_bytes,
    split_by_size,
)
from shortlist.llm.packets import pack_arrays, unpack_arrays
from shortlist.llm.tables import group_round_robin
from shortlist.llm.words import chain, dictionary, find_runs
from shortlist.operators.distances import top_k_lower_bound
from shortlist.sources.storage import IterationCheckpointer

# BM25 parameters for term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75

# The low bits of a term hash are reserved for the text's row index in its block, so one sort inverts the block.
_BLOCK_ROWS = 2**16
_ROW_MASK = np.uint64(_BLOCK_ROWS - 1)

# Weights are rounded up to multiples of this unit, so scores do not depend on summation order.
SCORE_UNIT = 2.0**-8

# A term that matches over this fraction of query-document pairs is cheaper to score by matrix product than by postings.
_DENSE_SHARE = 1 / 100

_DENSE_CELLS, _SCORES_AT_ONCE = 2**23, 2**20

# The number of postings per line of an unpacked shard, and their dtype.
_LINE = 8
_POSTING = np.dtype([("document", np.uint16), ("weight", np.uint16)])

# Maximum packed size of either side of a tile, as a multiple of one block's text size.
_TILE_SIDE = 5

# Approximate number of tiles per core whose replicated blocks are on disk at the same time.
_TILES_PER_CORE = 3

_BLOCK_SCHEMA = "block bigint, is_query boolean, part int, packet binary"


def _hash_slice_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    # A leading space separates adjacent texts, and eight trailing spaces make 8-byte reads safe for any word.
    content, offsets = from_binary_array(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), " " * 7, " ")
    )
    starts, ends = find_runs(
        (content - ord("a") < 26) | (content - ord("0") < 10) | (content > 127)
    )
    lengths = ends - starts
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=1)
    pad_bits = (8 * (8 - lengths).clip(0)).astype(np.uint64)
    hashes = chain(
        uint64_view[starts] << pad_bits >> pad_bits,
        uint64_view[np.maximum(starts, ends - 8)] << pad_bits,
    )
    # The hash so far covers the first and last eight bytes. For longer words, mix in the bytes between them.
    long_words = np.flatnonzero(lengths > 16)
    n_inner = (lengths[long_words] - 9) // 8
    word_ids = np.repeat(long_words, n_inner)
    chunk_ids = concat_ranges(np.ones_like(long_words), n_inner)
    np.add.at(
        hashes,
        word_ids,
        chain(uint64_view[starts[word_ids] + 8 * chunk_ids], chunk_ids.view(np.uint64)),
    )
    return hashes & ~_ROW_MASK, np.diff(np.searchsorted(starts, offsets))


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all terms in order, and the number of terms in each text.

    A term is a lowercased run of ASCII letters, digits and non-ASCII characters.
    """
    results = (
        _hash_slice_terms(texts[chunk])
        for chunk in split_by_size(row_sizes(texts), SLICE_BYTES)
    )
    return tuple(map(np.concatenate, zip(*results)))


def _build_inverted_index(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct terms, their posting offsets, and each posting's text index and term frequency."""
    tokens, lengths = hash_terms(texts)
    tokens |= lengths_to_run_ids(lengths).view(np.uint64)
    tokens.sort()
    posting_offsets = run_offsets(tokens)
    postings = tokens[posting_offsets[:-1]]
    terms = postings & ~_ROW_MASK
    text_ids = postings.astype(np.uint16)
    term_offsets = run_offsets(terms)
    return (
        terms[term_offsets[:-1]],
        term_offsets,
        text_ids,
        np.diff(posting_offsets).astype(np.uint32),
    )


def most_frequent_terms(texts: pa.Array) -> np.ndarray:
    """Return a hash of each text's most frequent term. Texts with the same hash usually share a language and genre."""
    top_terms = np.zeros(len(texts), np.uint64)
    for chunk in split_by_size(row_sizes(texts), SLICE_BYTES):
        terms, offsets, text_ids, tf = _build_inverted_index(texts[chunk])
        np.maximum.at(
            top_terms[chunk],
            text_ids,
            tf.astype(np.uint64) << 32 | np.repeat(terms >> 32, np.diff(offsets)),
        )
    return top_terms.astype(np.int32)


def _delta_encode(values: np.ndarray) -> np.ndarray:
    """Delta-encode unsigned integers. Deltas are small where values ascend and wrap around where they decrease."""
    return np.diff(values, prepend=values.dtype.type(0))


def _sums(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(steps, dtype=steps.dtype)


def _build_inverted_blocks(
    batches: Iterator[pa.RecordBatch], is_query: bool, n_parts: int, most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """For each block, yield one row of terms per hash partition (`part`), then a row of postings with a null `part`."""
    first_key = (2 * TaskContext.get().partitionId() + is_query) << 32
    chunks = split_batches_by_bytes(batches, "text", most_bytes)
    for block in (
        chunk[start : start + _BLOCK_ROWS]
        for chunk in chunks
        for start in range(0, len(chunk), _BLOCK_ROWS)
    ):
        terms, offsets, text_ids, tf = _build_inverted_index(block["text"])
        doc_freqs = np.diff(
            lengths_to_offsets(
                block["counts"].to_numpy(zero_copy_only=False)[text_ids]
            )[offsets]
        ).astype(np.uint32)
        partition_ids = (terms >> 32) * np.uint64(n_parts) >> 32
        bounds = run_offsets(partition_ids)
        packets = [
            pack_arrays(_delta_encode(terms[start:stop]), doc_freqs[start:stop])
            for start, stop in pairwise(bounds)
        ]
        rows = block.drop_columns("text").append_column(
            "key", pa.array(first_key + np.arange(len(block)))
        )
        yield pa.record_batch(
            {
                "block": np.full(len(bounds), first_key),
                "is_query": np.full(len(bounds), is_query),
                "part": pa.array(
                    [*partition_ids[bounds[:-1]].tolist(), None], pa.int32()
                ),
                "packet": [
                    *packets,
                    pack_arrays(
                        np.diff(offsets).astype(np.uint32), _delta_encode(text_ids), tf
                    ),
                ],
                "rows": pa.ListArray.from_arrays(
                    [0] * len(bounds) + [len(block)], rows.to_struct_array()
                ),
            }
        )
        first_key += len(block)


def _compute_term_statistics(requests: pa.Table) -> pa.Table:
    """For each block, return its terms' document frequencies (0 if not shared) and the IDs of its shared terms."""
    deltas, counts = zip(
        *(
            unpack_arrays(packet.as_py(), np.uint64, np.uint32)
            for packet in requests["packet"]
        )
    )
    (terms, codes), sizes = dictionary(np.concatenate(list(map(_sums, deltas)))), list(
        map(len, deltas)
    )
    is_query = np.repeat(requests["is_query"].to_numpy(), sizes)
    is_shared = np.logical_and(
        *(
            np.bincount(codes[mask], minlength=len(terms))
            for mask in (is_query, ~is_query)
        )
    )
    doc_freqs = np.bincount(codes, np.concatenate(counts)).astype(np.uint64)
    is_shared &= doc_freqs > 1
    doc_freqs *= is_shared
    term_ids = (np.cumsum(is_shared) + (requests["part"][0].as_py() << 32)).view(
        np.uint64
    )
    block_codes = np.split(codes, np.cumsum(sizes)[:-1])
    packets = [
        pack_arrays(doc_freqs[idx], _delta_encode(term_ids[idx[is_shared[idx]]]))
        for idx in block_codes
    ]
    return requests.drop_columns("packet").append_column("packet", pa.array(packets))


def _build_weighted_block(
    block: pa.Table, n_documents: int, mean_size: float
) -> pa.Table:
    """Pack a block's shared terms into one row: term lists for a query block, weighted posting lists for a shard."""
    block = block.sort_by("part")
    *responses, postings = block["packet"].to_pylist()
    stats = [
        unpack_arrays(response, np.uint64, np.uint64) for response in responses
    ] or [np.empty((2, 0), np.uint64)]
    doc_freqs, terms = map(
        np.concatenate, zip(*((counts, _sums(deltas)) for counts, deltas in stats))
    )
    sizes, text_ids, tf = unpack_arrays(postings, np.uint32, np.uint16, np.uint32)
    is_shared = doc_freqs > 0
    rows = block["rows"][-1].values
    mask = np.repeat(is_shared, sizes)
    doc_freqs = doc_freqs[is_shared]
    sizes = sizes[is_shared]
    text_ids = _sums(text_ids)[mask]
    tf = tf[mask]
    if block["is_query"][0].as_py():
        entries = lengths_to_run_ids(sizes).astype(np.uint32)[
            np.argsort(text_ids, kind="stable")
        ]
        packet = pack_arrays(
            _delta_encode(terms),
            np.bincount(text_ids, minlength=len(rows)),
            _delta_encode(entries),
        )
    else:
        idf = np.log1p(
            (n_documents - doc_freqs.astype(float) + 0.5) / (doc_freqs + 0.5)
        )
        length_norm = _K1 * (1 - _B + _B * rows.field("size").to_numpy() / mean_size)
        weights = np.repeat(idf * (_K1 + 1), sizes) * tf / (tf + length_norm[text_ids])
        packet = pack_arrays(
            _delta_encode(terms),
            sizes,
            _delta_encode(text_ids),
            np.ceil(weights / SCORE_UNIT).astype(np.uint16),
        )
    return (
        block.slice(len(responses))
        .select(["block", "is_query", "rows"])
        .append_column("packet", pa.array([packet]))
    )


def _unpack_selected_queries(
    packet: pa.Buffer, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, sizes, entries = unpack_arrays(packet, np.uint64, np.int64, np.uint32)
    entries = _sums(entries)[np.repeat(wanted, sizes)]
    is_used = np.zeros(len(terms), bool)
    is_used[entries] = True
    return (
        _sums(terms)[is_used],
        sizes[wanted],
        (np.cumsum(is_used, dtype=np.int32) - 1)[entries],
    )


class QueryBatch:
    """Selected queries of several blocks in CSR layout: `entries` indexes `terms`; `offsets` delimits each query."""

    def __init__(self, blocks: Iterable[tuple[pa.Buffer, np.ndarray]]):
        terms, sizes, entries = zip(*starmap(_unpack_selected_queries, blocks))
        self.terms, inverse = np.unique(np.concatenate(terms), return_inverse=True)
        starts, inverse = lengths_to_offsets(list(map(len, terms))), inverse.astype(
            np.int32
        )
        self.entries = np.concatenate(
            [inverse[start:].take(indices) for start, indices in zip(starts, entries)]
        )
        self.offsets = lengths_to_offsets(np.concatenate(sizes))


class Shard:
    """The posting lists of a shard's `wanted` documents. `greatest` is the maximum score any of them can reach.

    Each posting list is padded with zero weights to whole fixed-length lines, so it can be copied line by line.
    """

    def __init__(self, packet: pa.Buffer, wanted: np.ndarray):
        terms, sizes, doc_ids, weights = unpack_arrays(
            packet, np.uint64, np.uint32, np.uint16, np.uint16
        )
        doc_ids = _sums(doc_ids)
        mask = wanted[doc_ids]
        doc_ids = (np.cumsum(wanted) - 1)[doc_ids[mask]]
        weights = weights[mask]
        sizes = np.diff(lengths_to_offsets(mask)[lengths_to_offsets(sizes)])
        self.width = int(wanted.sum())
        self.terms = _sums(terms)[sizes > 0]
        self._sizes = sizes[sizes > 0]
        self.greatest, self._n_lines = np.bincount(doc_ids, weights, 1).max(), -(
            -self._sizes // _LINE
        )
        self._firsts = lengths_to_offsets(self._n_lines)
        self._lines = np.zeros((self._firsts[-1], _LINE), _POSTING)
        postings = self._lines.ravel()
        positions = concat_ranges(_LINE * self._firsts[:-1], self._sizes)
        postings["document"][positions], postings["weight"][positions] = (
            doc_ids,
            weights,
        )

    def _add_postings(
        self, matrix: np.ndarray, rows: np.ndarray, terms: np.ndarray
    ) -> None:
        """Add the posting weights of each of `terms` to the corresponding row of `matrix`. `rows` must be sorted."""
        n_lines = self._n_lines[terms]
        bounds = run_offsets(rows)
        lines = concat_ranges(self._firsts[terms], n_lines)
        line_offsets = lengths_to_offsets(n_lines)[bounds].tolist()
        for row, (start, stop) in zip(
            rows[bounds[:-1]].tolist(), pairwise(line_offsets)
        ):
            postings = self._lines.take(lines[start:stop], axis=0).ravel()
            np.add.at(
                matrix[row],
                postings["document"].astype(np.intp),
                postings["weight"].astype(np.float32),
            )

    def scores(
        self, queries: QueryBatch, query_ids: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of `query_ids`, each with its query-by-document score matrix in multiples of `SCORE_UNIT`."""
        query_term_ids, shard_term_ids = lookup_sorted(self.terms, queries.terms)
        term_map = np.full(len(queries.terms), -1, np.int32)
        term_map[query_term_ids] = shard_term_ids
        n_terms = np.diff(queries.offsets)[query_ids]
        n_docs = self.width
        terms = term_map[
            queries.entries[concat_ranges(queries.offsets[query_ids], n_terms)]
        ]
        matched = np.flatnonzero(terms >= 0)
        offsets = np.searchsorted(matched, lengths_to_offsets(n_terms))
        terms = terms[matched]

        pair_counts = np.bincount(terms, minlength=len(self.terms)) * self._sizes
        dense_terms = np.flatnonzero(
            pair_counts > _DENSE_SHARE * len(query_ids) * n_docs + n_docs
        )
        dense_terms = dense_terms[
            np.argsort(-pair_counts[dense_terms])[: _DENSE_CELLS // n_docs]
        ]
        columns = np.full(len(self.terms), -1, np.int32)
        weights = np.zeros((len(dense_terms), n_docs), np.float32)
        columns[dense_terms] = np.arange(len(dense_terms))
        self._add_postings(weights, columns[dense_terms], dense_terms)

        for chunk in split_by_size(
            np.full(len(query_ids), n_docs + len(dense_terms)), _SCORES_AT_ONCE
        ):
            rows = lengths_to_run_ids(np.diff(offsets[chunk.start : chunk.stop + 1]))
            chunk_terms = terms[offsets[chunk.start] : offsets[chunk.stop]]
            query_matrix = np.zeros(
                (len(query_ids[chunk]), len(dense_terms)), np.float32
            )
            is_dense = columns[chunk_terms] >= 0
            query_matrix[rows[is_dense], columns[chunk_terms[is_dense]]] = 1
            scores = query_matrix @ weights
            self._add_postings(scores, rows[~is_dense], chunk_terms[~is_dense])
            yield chunk, scores


def select_top_candidates(
    scores: np.ndarray, min_scores: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (rows, columns) of each row's top `depth` scores that reach its minimum, plus ties and a few more."""
    thresholds = np.maximum(top_k_lower_bound(scores, depth), min_scores).astype(
        scores.dtype
    )
    return np.divmod(np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1])


def iter_stored_blocks(
    tile: pa.Table, is_query: bool
) -> Iterator[tuple[pa.RecordBatch, pa.Buffer]]:
    """Yield the rows and packet of each of a tile's query blocks, or each of its shards, in descending key order."""
    for i in pc.sort_indices(tile["block"]).to_pylist()[::-1]:
        if tile["is_query"][i].as_py() == is_query:
            yield pa.RecordBatch.from_struct_array(tile["rows"][i].values), tile[
                "packet"
            ][i].as_buffer()


@dataclass(frozen=True)
class ShardedIndex:
    """Checkpointed query and document `blocks`. A tile pairs one group of query blocks with one group of shards.

    Tiling replicates each block many times, so tiles are searched in `stripes` of a few query groups, each with a
    checkpointer for its latest result.
    """

    blocks: DataFrame
    query_groups: int
    shard_groups: int
    stripes: dict[range, IterationCheckpointer]

    @classmethod
    def build(
        cls,
        queries: DataFrame,
        documents: DataFrame,
        n_documents: int,
        mean_size: float,
        block_bytes: int,
    ) -> "ShardedIndex":
        """Build one block per partition of `queries` and `documents`, or several if it far exceeds `block_bytes`.

        Both inputs have a `text`, its `size`, and a `counts` flag marking the rows included in the corpus's
        `n_documents`. Each block stores the non-text columns in `rows`, with a new `key` that ascends within the block.
        """
        n_parts = max(1, math.ceil(n_documents * mean_size / (4 * block_bytes)))
        row_fields = "".join(
            f"{name}: {dtype}, " for name, dtype in documents.drop("text").dtypes
        )
        rows_ddl = f"rows array<struct<{row_fields}key: bigint>>"
        checkpointer = IterationCheckpointer()
        invert = partial(
            _build_inverted_blocks, n_parts=n_parts, most_bytes=3 * block_bytes // 2
        )
        query_blocks, document_blocks = (
            df.mapInArrow(
                partial(invert, is_query=is_query), f"{_BLOCK_SCHEMA}, {rows_ddl}"
            )
            for df, is_query in ((queries, True), (documents, False))
        )
        # Checkpoint one side at a time, so the texts' shuffle files are not on disk for both at once.
        inverted = checkpointer.store(
            checkpointer.store(query_blocks).union(document_blocks)
        )
        requests = group_round_robin(
            inverted.filter("part IS NOT NULL").drop("rows"), "part", n_parts
        )
        term_stats = requests.applyInArrow(_compute_term_statistics, _BLOCK_SCHEMA)
        by_block = (
            inverted.filter("part IS NULL")
            .unionByName(term_stats, allowMissingColumns=True)
            .groupBy("block")
        )
        schema = f"block bigint, is_query boolean, {rows_ddl}, packet binary"
        blocks = checkpointer.store(
            by_block.applyInArrow(
                lambda block: _build_weighted_block(block, n_documents, mean_size),
                schema,
            )
        )

        sizes = dict(
            blocks.groupBy("is_query")
            .agg(F.sum(F.octet_length("packet") + 64 * F.size("rows")))
            .collect()
        )
        side_bytes = np.array([sizes.get(True, 1), sizes.get(False, 1)])
        n_groups = -(-side_bytes // (_TILE_SIDE * block_bytes))
        # Create at least one tile per core. Square tiles minimize block replication.
        n_cores = blocks.sparkSession.sparkContext.defaultParallelism
        while n_groups.prod() < n_cores:
            n_groups[(side_bytes / n_groups).argmax()] += 1
        n_tiles = int(n_groups.prod())
        step = int(n_groups[1] * max(1, _TILES_PER_CORE * n_cores // n_groups[1]))
        stripes = {
            range(start, min(start + step, n_tiles)): IterationCheckpointer()
            for start in range(0, n_tiles, step)
        }
        return cls(blocks, *n_groups.tolist(), stripes)

    def _tiles(self, key: str, is_query: bool) -> str:
        """Return a SQL expression for the IDs of the tiles that contain `key`."""
        width = self.shard_groups
        last_tile = self.query_groups * self.shard_groups - 1
        if is_query:
            first_tile = f"int(shiftright({key}, 33) % {self.query_groups}) * {width}"
            return f"sequence({first_tile}, {first_tile} + {width - 1})"
        return f"sequence(int(shiftright({key}, 33) % {width}), {last_tile}, {width})"

    def _stripe(
        self, stripe: range, pairs: DataFrame, search: Callable, schema: str
    ) -> DataFrame:
        block_tiles_sql = (
            f"if(is_query, {self._tiles('block', True)}, {self._tiles('block', False)})"
        )
        pair_tiles_sql = f"array_union({self._tiles('query', True)}, {self._tiles('document', False)})"
        stripe_filter = f"tile -> tile BETWEEN {stripe[0]} AND {stripe[-1]}"
        blocks, pairs = (
            df.selectExpr("*", f"explode(filter({tiles_sql}, {stripe_filter})) AS tile")
            for df, tiles_sql in (
                (self.blocks, block_tiles_sql),
                (pairs, pair_tiles_sql),
            )
        )
        # Add placeholder rows: if empty, `pairs` would lose its partitioning and Spark would shuffle the blocks again.
        placeholders = pairs.sparkSession.range(
            stripe.start, stripe.stop, numPartitions=1
        ).selectExpr("int(id) AS tile")
        pairs = pairs.unionByName(placeholders, allowMissingColumns=True)
        tiles = group_round_robin(blocks, "tile", len(stripe)).cogroup(
            group_round_robin(pairs, "tile", len(stripe))
        )
        return tiles.applyInArrow(
            lambda tile_blocks, tile_pairs: search(tile_blocks, tile_pairs.drop_null()),
            schema,
        )

    def each_tile(
        self,
        pairs: DataFrame,
        search: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `search` to each tile's blocks and the `pairs` whose `query` or `document` key is in that tile.

        `merge` receives the rows for a subset of queries from all their tiles. The result is valid until the next
        search.
        """
        if len(self.stripes) == 1:
            return merge(self._stripe(*self.stripes, pairs, search, schema))
        results = (
            checkpointer.store(merge(self._stripe(stripe, pairs, search, schema)))
            for stripe, checkpointer in self.stripes.items()
        )
        return reduce(lambda acc, df: acc.union(df), results)
