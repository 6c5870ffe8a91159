"""Join every word in a corpus to a lookup table of its distinct words, without exploding to one row per word.

    blocks    = the tokenized texts: each block has a dictionary of its words and a layout of their positions
    responses = the dictionaries, hash-partitioned by word and joined with the table
    result    = each block's layout, with its words replaced by the values in the responses

Each word is shuffled once per block regardless of its frequency, and no worker holds more than one partition of the
table. A request row holds all of a block's words for one partition, and its response holds only the values, in the same
order. The `to` column routes each row to a partition or a block, so one shuffle carries both dictionaries and layouts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shortlist.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    row_sizes,
    run_offsets,
    split_batches_by_bytes,
    split_by_size,
)
from shortlist.llm.packets import pack_arrays, unpack_arrays
from shortlist.llm.words import chain

BLOCK_BYTES = 2**23

# Each table partition receives about as many word lookups as there are dictionary entries in this many blocks.
_BLOCKS_PER_PARTITION = 2

# Partition ids start at 0, and block ids start at this value.
_FIRST_BLOCK_ID = 2**32

# A layout stores each word's frequency rank in one byte. Ranks at or above this value go in an overflow array.
_LARGE_RANK = 255

# Approximate number of words per batch when mapping a block's words to their values.
_WORDS_PER_BATCH = 2**16

_MESSAGE_SCHEMA = "to bigint, sender bigint, packet binary"

# Tokenizes texts, returning all words in order and the word count of each text.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# Builds an output batch from one row per text (with `n_words` as the last column) and each word's list of values.
BatchFinalizer = Callable[[pa.RecordBatch, pa.ListArray], pa.RecordBatch]


def dictionary_encode_words(
    texts: pa.Array, tokenize: Splitter
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of `texts`, dictionary-encoded in order of first occurrence, and each text's word count."""
    words, counts = zip(
        *(
            tokenize(texts[chunk])
            for chunk in split_by_size(row_sizes(texts), SLICE_BYTES)
        )
    )
    return pa.concat_arrays(words).dictionary_encode(), np.concatenate(counts)


def _hash_words(words: pa.Array) -> np.ndarray:
    content, offsets = from_binary_array(words)
    byte_positions = concat_ranges(
        np.zeros(len(words), np.int64), np.diff(offsets)
    ).view(np.uint64)
    return np.diff(
        np.append(np.uint64(0), np.cumsum(chain(byte_positions, content)))[offsets]
    )


def _assign_partitions(words: pa.Array, n_parts: int) -> np.ndarray:
    hashes = [
        _hash_words(words[chunk])
        for chunk in split_by_size(row_sizes(words), SLICE_BYTES)
    ]
    return (np.concatenate([np.empty(0, np.uint64), *hashes]) % n_parts).astype(
        np.uint32
    )


def _pack_lists(content: np.ndarray, offsets: np.ndarray) -> bytes:
    return pack_arrays(content, np.diff(offsets).astype(np.uint32))


def _unpack_lists(
    packets: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize `packets` into flattened values, list offsets and the index of each packet's first list."""
    empty = np.empty(0, dtype), np.empty(0, np.uint32)
    contents, lengths = zip(
        empty, *(unpack_arrays(packet.as_py(), dtype, np.uint32) for packet in packets)
    )
    return (
        np.concatenate(contents),
        lengths_to_offsets(np.concatenate(lengths)),
        np.cumsum(list(map(len, lengths))),
    )


def _build_block_messages(
    block_id: int, batch: pa.RecordBatch, tokenize: Splitter, n_parts: int
) -> pa.RecordBatch:
    """Build one lookup request per target partition, plus a row for the block itself with its layout and `texts`."""
    words, counts = dictionary_encode_words(batch["text"], tokenize)
    frequencies = np.bincount(words.indices.to_numpy())
    frequency_order = np.argsort(-frequencies, kind="stable")
    ranks = np.empty(len(frequencies), np.uint32)
    ranks[frequency_order] = np.arange(1, len(frequencies) + 1)
    partition_ids = _assign_partitions(words.dictionary, n_parts)[frequency_order]
    partition_order = np.argsort(partition_ids, kind="stable")
    bounds = run_offsets(partition_ids[partition_order])
    partitioned_words = words.dictionary.take(frequency_order[partition_order])
    packets = [
        _pack_lists(*from_binary_array(partitioned_words[start:stop]))
        for start, stop in pairwise(bounds)
    ]
    # Frequent words have low ranks. Words that occur once rank last, in order of position, so they can be encoded as 0.
    ranks = (ranks * (frequencies > 1))[words.indices.to_numpy()]
    layout = pack_arrays(
        ranks.clip(max=_LARGE_RANK).astype(np.uint8),
        ranks[ranks >= _LARGE_RANK],
        partition_ids,
    )
    text_metadata = (
        batch.drop_columns("text")
        .append_column("n_words", pa.array(counts, pa.int64()))
        .to_struct_array()
    )
    return pa.record_batch(
        {
            "to": np.int64(
                [*partition_ids[partition_order[bounds[:-1]]].tolist(), block_id]
            ),
            "sender": np.full(len(bounds), block_id, np.int64),
            "packet": [*packets, layout],
            "texts": pa.ListArray.from_arrays(
                [0] * len(bounds) + [len(text_metadata)], text_metadata
            ),
        }
    )


def _decode_requests(requests: pa.Table) -> tuple[pa.DictionaryArray, np.ndarray]:
    content, offsets, bounds = _unpack_lists(requests["packet"], np.uint8)
    return to_binary_array(content, offsets).dictionary_encode(), bounds


def _build_responses(
    requests: pa.Table, get_values: Callable[[pa.Array], pa.ListArray], dtype: type
) -> pa.Table:
    if requests["to"][0].as_py() >= _FIRST_BLOCK_ID:
        return pa.table({})
    words, bounds = _decode_requests(requests)
    table = get_values(words.dictionary)
    values_by_request = (
        table.take(words.indices[start:stop]) for start, stop in pairwise(bounds)
    )
    packets = [
        _pack_lists(
            values.flatten().to_numpy().astype(dtype), values.offsets.to_numpy()
        )
        for values in values_by_request
    ]
    return pa.table(
        {"to": requests["sender"], "sender": requests["to"], "packet": packets}
    )


def _reassemble_block(
    layout: pa.Table, responses: pa.Table, dtype: type, finalize: BatchFinalizer
) -> Iterator[pa.RecordBatch]:
    byte_ranks, overflow_ranks, partition_ids = unpack_arrays(
        layout["packet"][0].as_py(), np.uint8, np.uint32, np.uint32
    )
    ranks = byte_ranks.astype(np.uint32)
    ranks[byte_ranks == _LARGE_RANK] = overflow_ranks
    ranks[byte_ranks == 0] = np.arange(ranks.max(initial=0), len(partition_ids)) + 1
    rank_to_index = np.empty(len(partition_ids) + 1, np.int32)
    rank_to_index[1 + np.argsort(partition_ids, kind="stable")] = np.arange(
        len(partition_ids)
    )
    content, offsets, _ = _unpack_lists(responses.sort_by("sender")["packet"], dtype)
    values = pa.ListArray.from_arrays(offsets, content)
    text_metadata = layout["texts"][0].values
    bounds = lengths_to_offsets(text_metadata.field("n_words").to_numpy())
    for chunk in split_by_size(np.diff(bounds) + 1, _WORDS_PER_BATCH):
        chunk_values = values.take(
            rank_to_index[ranks[bounds[chunk.start] : bounds[chunk.stop]]]
        )
        yield finalize(
            pa.RecordBatch.from_struct_array(text_metadata[chunk]), chunk_values
        )


@dataclass(frozen=True)
class WordBlocks:
    """Tokenized text blocks, stored as message `rows` for a word lookup table with `n_parts` partitions."""

    rows: DataFrame
    n_parts: int

    @classmethod
    def of(
        cls, texts: DataFrame, tokenize: Splitter, block_bytes: int = BLOCK_BYTES
    ) -> "WordBlocks":
        """Tokenize the non-null `text` column into blocks, each holding about `block_bytes` or one longer text."""
        total_bytes = texts.selectExpr(
            "coalesce(sum(octet_length(text) + 16L), 0)"
        ).first()[0]
        n_parts = max(1, math.ceil(total_bytes / (_BLOCKS_PER_PARTITION * block_bytes)))

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start_id = _FIRST_BLOCK_ID * (1 + TaskContext.get().partitionId())
            for block_id, batch in enumerate(
                split_batches_by_bytes(batches, "text", block_bytes), start_id
            ):
                yield _build_block_messages(block_id, batch, tokenize, n_parts)

        passthrough_fields = "".join(
            f"{name}: {dtype}, " for name, dtype in texts.drop("text").dtypes
        )
        schema = f"{_MESSAGE_SCHEMA}, texts array<struct<{passthrough_fields}n_words: bigint>>"
        # A retried task may receive its rows in a different order. Sort them to keep the blocks deterministic.
        return cls(
            texts.sortWithinPartitions(F.xxhash64("text"), *texts.columns).mapInArrow(
                build_blocks, schema
            ),
            n_parts,
        )

    def _delivered(self) -> GroupedData:
        """Group rows by destination. Both join steps use this same plan, so Spark computes and shuffles it only once."""
        return self.rows.groupBy("to")

    def _finished(
        self, responses: DataFrame, dtype: type, finalize: BatchFinalizer, schema: str
    ) -> DataFrame:
        def reassemble(layout: pa.Table, block_responses: pa.Table) -> pa.Table:
            is_block = layout["to"][0].as_py() >= _FIRST_BLOCK_ID
            return (
                pa.Table.from_batches(
                    _reassemble_block(layout, block_responses, dtype, finalize)
                )
                if is_block
                else pa.table({})
            )

        return (
            self._delivered()
            .cogroup(responses.groupBy("to"))
            .applyInArrow(reassemble, schema)
        )

    def words(self) -> DataFrame:
        """Return each distinct `word` with its partition id (`part`)."""

        def deduplicate_words(requests: pa.Table) -> pa.Table:
            words = _decode_requests(requests)[0].dictionary.cast(pa.string())
            return pa.table(
                {"part": pa.repeat(requests["to"][0], len(words)), "word": words}
            )

        requests = self.rows.filter(F.col("to") < _FIRST_BLOCK_ID).select(
            "to", "packet"
        )
        return requests.groupBy("to").applyInArrow(
            deduplicate_words, "part bigint, word string"
        )

    def join(
        self, table: DataFrame, dtype: type, finalize: BatchFinalizer, schema: str
    ) -> DataFrame:
        """Look up each word's `values` in `table`, which may cover a subset of `words()`, and apply `finalize`."""

        def join_partition(requests: pa.Table, table_partition: pa.Table) -> pa.Table:
            def get_values(words: pa.Array) -> pa.ListArray:
                indices = pc.index_in(
                    words, table_partition["word"].combine_chunks().cast(pa.binary())
                )
                return table_partition["values"].combine_chunks().take(indices)

            return _build_responses(requests, get_values, dtype)

        responses = (
            self._delivered()
            .cogroup(table.groupBy("part"))
            .applyInArrow(join_partition, _MESSAGE_SCHEMA)
        )
        return self._finished(responses, dtype, finalize, schema)

    def compute(
        self,
        get_values: Callable[[pa.Array], pa.ListArray],
        dtype: type,
        finalize: BatchFinalizer,
        schema: str,
    ) -> DataFrame:
        """Like `join`, but compute the values within each partition, once per distinct word."""
        responses = self._delivered().applyInArrow(
            lambda requests: _build_responses(requests, get_values, dtype),
            _MESSAGE_SCHEMA,
        )
        return self._finished(responses, dtype, finalize, schema)
