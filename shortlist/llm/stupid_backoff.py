"""Stupid backoff language model scoring (Brants et al., 2007), implemented as a join of n-grams with their counts.

    n-grams = documents, exploded and counted per block of documents
    counts  = n-grams, hash-partitioned and summed
    scores  = n-grams joined with counts, shuffled back to their block and summed per document

The model is fully distributed and no n-grams are pruned. Counts are pre-aggregated, so a block emits each n-gram
once regardless of its frequency. There are several n-grams per word, so one row per n-gram would be many times the
size of the corpus. Instead, each row packs all n-grams of one (block, partition) pair as sorted, delta-encoded hashes
of about four bytes each. The lookup result for a row contains only the counts, in the same order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shortlist.llm.batches import (
    to_binary_array,
    from_binary_array,
    lookup_sorted,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_offsets,
)
from shortlist.llm.tables import group_round_robin, select_id_and_text, stored_size
from shortlist.llm.words import chain, is_letter_or_digit, word_fingerprints

# Deliberately high ratio, used to estimate the number of n-grams before counting them.
_WORDS_PER_BYTE = 1 / 6
_LEAST_HASHES, _MOST_HASHES = 2**46, 2**63 - 2**32

_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_unknown bigint, log_score double"


@dataclass(frozen=True)
class BackoffSettings:
    """Scoring settings. N-grams have up to `order` words, and each backoff step multiplies the score by `discount`.

    N-grams are identified by hash. The hash space scales with the corpus to keep the fraction of colliding lookups
    at or below roughly `collision_rate`. A task processes one block of about `block_bytes` of text at a time.
    """

    order: int = 3
    discount: float = 0.4
    collision_rate: float = 1e-6
    block_bytes: int = 2**23


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode non-negative `values` as base-128 varints, with one binary value per slice defined by `offsets`."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 2**bits
    starts = lengths_to_offsets(sizes)
    # Write every value at the maximum width, last byte first, so that subsequent values overwrite the excess bytes.
    packed = np.empty(starts[-1] + sizes.max(initial=0), np.uint8)
    for byte_index in reversed(range(sizes.max(initial=0))):
        packed[byte_index:][starts[:-1]] = (values >> 7 * byte_index).astype(
            np.uint8
        ) | 128
    packed[starts[1:] - 1] &= 127
    return to_binary_array(packed, starts[offsets])


def decode_varints(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` back into values and offsets."""
    packed, byte_offsets = from_binary_array(encoded.combine_chunks())
    ends = np.flatnonzero(packed < 128)
    sizes = np.diff(ends, prepend=-1).astype(np.uint8)
    payload = packed & 127
    values = np.zeros(len(ends), np.int64)
    starts = ends + 1 - sizes
    for byte_index in reversed(range(sizes.max(initial=0))):
        values <<= 7
        values |= payload[byte_index:].take(starts, mode="clip") * (sizes > byte_index)
    return values, np.searchsorted(ends, byte_offsets)


def _encode_delta_varints(keys: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    deltas = np.diff(keys, prepend=0)
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    return encode_varints(deltas, offsets)


def _decode_delta_varints(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = decode_varints(encoded)
    deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1])[:-1]
    return np.cumsum(deltas, out=deltas), offsets


@dataclass(frozen=True)
class _NgramHasher:
    """Hashes the n-grams of each length up to `order` into `parts` partitions of `width` hash values each."""

    order: int
    parts: int
    width: int

    def grams(
        self, word_hashes: np.ndarray, n_words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 0 to `order`, yield a mask of the words that end an n-gram, and the n-gram hashes.

        The empty n-gram ends at every word, so its count is the total number of words in the corpus.
        """
        positions = (
            concat_ranges(np.zeros_like(n_words), n_words)
            .clip(max=self.order)
            .astype(np.uint8)
        )
        fingerprints = np.zeros_like(word_hashes)
        for length in range(self.order + 1):
            if length:
                fingerprints = chain(np.roll(fingerprints, 1), word_hashes)
            ends_ngram = positions + 1 >= length
            yield ends_ngram, (
                fingerprints[ends_ngram] % (self.parts * self.width)
            ).view(np.int64)

    def explode(self, key: tuple, block: pa.Table) -> pa.Table:
        tables = []
        for length, (_, hashes) in enumerate(self.grams(*_hash_words(block))):
            hashes.sort()
            hash_offsets = run_offsets(hashes)
            partition_ids, keys = np.divmod(hashes[hash_offsets[:-1]], self.width)
            offsets = run_offsets(partition_ids)
            id_cols = (
                np.full(len(offsets) - 1, key[0].as_py()),
                length * self.parts + partition_ids[offsets[:-1]],
            )
            packed = _encode_delta_varints(keys, offsets), encode_varints(
                np.diff(hash_offsets), offsets
            )
            tables.append(
                pa.table(
                    [*np.int32(id_cols), *packed], ["block", "part", "keys", "counts"]
                )
            )
        return pa.concat_tables(tables)

    def by_part(self, df: DataFrame) -> GroupedData:
        return group_round_robin(df, "part", (self.order + 1) * self.parts)

    def exploded(self, blocks: GroupedData) -> GroupedData:
        schema = "block int, part int, keys binary, counts binary"
        return self.by_part(
            blocks.applyInArrow(lambda key, block: self.explode(key, block), schema)
        )


def _hash_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return word_fingerprints(block["text"].combine_chunks(), is_letter_or_digit)


def _total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(stored_size())).first()[0] or 1


def _group_into_blocks(docs: DataFrame, n_blocks: int) -> GroupedData:
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    return group_round_robin(
        select_id_and_text(docs, block_id.alias("block")), "block", n_blocks
    )


def _build_count_table(ngrams: GroupedData, least_count: int) -> DataFrame:
    def sum_counts(partition: pa.Table) -> pa.Table:
        keys = _decode_delta_varints(partition["keys"])[0]
        counts = decode_varints(partition["counts"])[0]
        sort_order = np.argsort(keys)
        starts = run_offsets(keys[sort_order])[:-1]
        totals = np.add.reduceat(counts[sort_order], starts)
        frequent = np.flatnonzero(totals >= least_count)
        offsets = np.unique([0, len(frequent)])
        packed = _encode_delta_varints(
            keys[sort_order[starts[frequent]]], offsets
        ), encode_varints(totals[frequent], offsets)
        return pa.table(
            [partition["part"][: len(offsets) - 1], *packed], ["part", "keys", "counts"]
        )

    return ngrams.applyInArrow(sum_counts, "part int, keys binary, counts binary")


def _join_partition(asked: pa.Table, table: pa.Table) -> pa.Table:
    keys, offsets = _decode_delta_varints(asked["keys"])
    matched, table_indices = lookup_sorted(
        _decode_delta_varints(table["keys"])[0], keys
    )
    counts = np.zeros(len(keys), np.int64)
    counts[matched] = decode_varints(table["counts"])[0][table_indices]
    return asked.select(["block", "part"]).append_column(
        "counts", encode_varints(counts, offsets)
    )


def _leave_one_out_counts(
    hashes: np.ndarray, totals: np.ndarray, doc_indices: np.ndarray | None
) -> np.ndarray:
    """Return each hash's count from `totals` (in hash order), minus same-document occurrences if given `doc_indices`."""
    sort_order = np.argsort(hashes)
    ranks = lengths_to_run_ids(np.diff(run_offsets(hashes[sort_order])))
    counts = np.empty_like(hashes)
    sorted_counts = totals[ranks]
    if doc_indices is not None:
        sort_order = np.sort(ranks << 32 | sort_order) & (2**32 - 1)
        in_doc_counts = np.diff(run_offsets(ranks, doc_indices[sort_order]))
        sorted_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts[sort_order] = sorted_counts.clip(0)
    return counts


def _score_block(
    block: pa.Table,
    ngram_counts: pa.Table,
    hasher: _NgramHasher,
    discount: float,
    leave_one_out: bool,
) -> pa.Table:
    word_hashes, n_words = _hash_words(block)
    doc_indices = lengths_to_run_ids(n_words)
    ngram_counts = ngram_counts.sort_by("part")
    for length, (ends_ngram, hashes) in enumerate(hasher.grams(word_hashes, n_words)):
        totals = decode_varints(
            ngram_counts["counts"].filter(
                pc.equal(pc.divide(ngram_counts["part"], hasher.parts), length)
            )
        )[0]
        counts = np.zeros(len(word_hashes))
        counts[ends_ngram] = _leave_one_out_counts(
            hashes, totals, doc_indices[ends_ngram] if leave_one_out else None
        )
        if length == 0:
            scores = 1 / counts.clip(1)
            context_counts = counts
            continue
        scores[ends_ngram] *= discount
        np.divide(
            counts, np.maximum(context_counts, counts), out=scores, where=counts > 0
        )
        context_counts = np.roll(counts, 1)
        if length == 1:
            n_unknown = np.bincount(doc_indices[counts == 0], minlength=len(block))
    log_scores = np.bincount(doc_indices, np.log(scores), len(block)).astype(float)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": n_words,
            "n_unknown": n_unknown,
            "log_score": log_scores,
        }
    )


def compute_backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    settings: BackoffSettings = BackoffSettings(),
) -> DataFrame:
    """Score `docs` (`doc_id`, `text`) using n-gram counts from all of `training`.

    Without `training`, scoring is leave-one-out: each document is scored against all other rows of `docs`, since its
    own n-grams would make any text look fluent. Words are lowercased runs of letters and digits. An out-of-vocabulary
    word backs off one more step, to 1 / total word count.

    Returns `doc_id`, `n_words`, `n_unknown` (out-of-vocabulary words), `log_score` (the sum of natural log word scores)
    and `perplexity` (lower for more typical text) for each row. Text that is null or has no words gets a `log_score`
    of 0 and a null perplexity. Very long texts are scored whole, by the task that processes their block. Duplicate
    rows contribute to each other's counts. Empty input yields empty output, and other columns are ignored.
    """
    leave_one_out = training is None
    docs_bytes = _total_bytes(docs)
    training_bytes = docs_bytes if leave_one_out else _total_bytes(training)
    n_blocks, n_training_blocks = (
        math.ceil(n / settings.block_bytes) for n in (docs_bytes, training_bytes)
    )
    n_partitions = max(n_blocks, n_training_blocks)
    hash_space = min(
        _MOST_HASHES,
        max(_LEAST_HASHES, training_bytes * _WORDS_PER_BYTE / settings.collision_rate),
    )
    hasher = _NgramHasher(
        settings.order, n_partitions, math.ceil(hash_space / n_partitions)
    )

    blocks = _group_into_blocks(docs, n_blocks)
    ngrams = hasher.exploded(blocks)
    training_ngrams = (
        ngrams
        if leave_one_out
        else hasher.exploded(_group_into_blocks(training, n_training_blocks))
    )
    # An n-gram that occurs once always has a leave-one-out count of zero, so it need not be stored.
    count_table = _build_count_table(
        training_ngrams, least_count=2 if leave_one_out else 1
    )
    ngram_counts = ngrams.cogroup(hasher.by_part(count_table)).applyInArrow(
        _join_partition, "block int, part int, counts binary"
    )
    scores = blocks.cogroup(
        group_round_robin(ngram_counts, "block", n_blocks)
    ).applyInArrow(
        lambda block, counts: _score_block(
            block, counts, hasher, settings.discount, leave_one_out
        ),
        _SCORE_SCHEMA,
    )
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))
