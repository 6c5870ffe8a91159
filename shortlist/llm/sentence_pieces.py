"""Encode a corpus to SentencePiece token ids using a lookup table of its distinct words.

SentencePiece replaces whitespace with a marker that prefixes the next piece. If no piece in the model has a marker
after a non-marker character, pieces never span word boundaries, and a text's ids are the concatenation of its words'
ids. Each distinct word is therefore encoded once, and its ids are joined back to every occurrence.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shortlist.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    row_sizes,
    split_by_size,
)
from shortlist.llm.tables import select_id_and_text
from shortlist.llm.word_table import BLOCK_BYTES, WordBlocks

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker.
_SPACE_MARKER = "▁"

# A model is a serialized protobuf, so appended fields override earlier ones. This normalizer_spec disables the
# character map, the dummy prefix and extra whitespace removal, so already normalized text passes through unchanged.
_NO_NORMALIZATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model, shipped to executors in the task closure."""

    definition: bytes

    @classmethod
    def read(cls, path: str | None = None) -> "PieceModel":
        """Load the model at `path`, or the default model in TOKENIZER_DIR."""
        return cls(
            Path(path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}").read_bytes()
        )

    def __reduce__(self):
        return PieceModel, (self.definition,)

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition + _NO_NORMALIZATION)

    def keeps_words_apart(self) -> bool:
        """Return whether pieces never span word boundaries. This requires the marker to be in the vocabulary."""
        pieces = self.processor.id_to_piece(list(range(len(self.processor))))
        return _SPACE_MARKER in pieces and not any(
            map(re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}").search, pieces)
        )

    def marked_texts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize each text into a single chunk. Return the chunks and the chunk count per text."""
        normalized = [
            self.processor.normalize(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(normalized, pa.binary()), np.ones(len(texts), np.int64)

    def marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize texts and split before each run of markers. Return the chunks and the chunk count per text."""
        content, offsets = from_binary_array(self.marked_texts(texts)[0])
        first, second, third = _SPACE_MARKER.encode()
        markers = np.flatnonzero(content[:-2] == first)
        markers = markers[
            (content[markers + 1] == second) & (content[markers + 2] == third)
        ]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[markers] = True
        is_boundary[markers + len(_SPACE_MARKER.encode())] = False
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(content, chunk_offsets), np.diff(
            np.searchsorted(chunk_offsets, offsets)
        )

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each normalized chunk to a list of token ids."""
        batches = (
            chunks[batch_slice].to_pylist()
            for batch_slice in split_by_size(row_sizes(chunks), SLICE_BYTES)
        )
        encoded = (self._segmenter.encode(batch, num_threads=1) for batch in batches)
        return pa.concat_arrays(
            [pa.array(ids, pa.list_(pa.int32())) for ids in encoded]
        )


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    add_bos: bool = False,
    add_eos: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode `docs` (`doc_id`, `text`) to (`doc_id`, `ids`), matching SentencePiece with sampling disabled.

    Null text is treated as empty and yields only the requested BOS and EOS ids. A task holds about `block_bytes` of
    text, or a single longer text; texts are never split across blocks. Duplicate rows and rows with a null id are
    preserved, empty input yields empty output, and other columns are ignored. If the model's pieces span word
    boundaries, whole texts are deduplicated and encoded instead of words.
    """
    prefix_ids = [model.processor.bos_id()] * add_bos
    suffix_ids = [model.processor.eos_id()] * add_eos
    if -1 in prefix_ids + suffix_ids:
        raise ValueError("the model has no such start or end id")

    def assemble_doc_ids(
        batch: pa.RecordBatch, word_tokens: pa.ListArray
    ) -> pa.RecordBatch:
        doc_offsets = word_tokens.offsets.to_numpy()[
            lengths_to_offsets(batch["n_words"].to_numpy())
        ]
        insert_positions = np.transpose(
            [doc_offsets[:-1]] * add_bos + [doc_offsets[1:]] * add_eos
        ).astype(np.intp)
        ids = np.insert(
            word_tokens.flatten().to_numpy(),
            insert_positions.ravel(),
            (prefix_ids + suffix_ids) * len(batch),
        )
        offsets = doc_offsets + len(prefix_ids + suffix_ids) * np.arange(
            len(doc_offsets)
        )
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(offsets, ids)}
        )

    split = model.marked_words if model.keeps_words_apart() else model.marked_texts
    blocks = WordBlocks.of(select_id_and_text(docs), split, block_bytes)
    return blocks.compute(
        model.segment, np.int32, assemble_doc_ids, "doc_id bigint, ids array<int>"
    )


def decoded_text(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array column of token `ids` to text. A null array decodes to null."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            flat_ids, offsets = batch.values.to_numpy(), batch.offsets.to_pylist()
            texts = [
                model.processor.decode(flat_ids[start:stop].tolist()) or ""
                for start, stop in pairwise(offsets)
            ]
            yield pa.array(
                texts, pa.string(), mask=batch.is_null().to_numpy(zero_copy_only=False)
            )

    return F.arrow_udf(decode, "string")(ids)
