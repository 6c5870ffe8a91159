"""Vectorized word tokenization and 64-bit fingerprinting for batches of texts."""

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from shortlist.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    row_sizes,
    split_by_size,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

# Newline padding before the first text and after the last, so short lookaheads and lookbehinds need no bounds check.
_MARGIN = 4

CharPredicate = Callable[[str], bool]


def is_visible(character: str) -> bool:
    return not character.isspace()


def is_letter(character: str) -> bool:
    """Return True for letters and for combining marks, which many scripts use for vowels."""
    return unicodedata.category(character)[0] in "LM"


def is_letter_or_digit(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def lowercase_code_point(character: str) -> int:
    return ord(character.lower()[0])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(_MIX_1)
    values = (values ^ values >> 27) * np.uint64(_MIX_2)
    return values ^ values >> 31


def chain(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each pair of fingerprints into one order-sensitive fingerprint."""
    return mix64(first * np.uint64(_GOLDEN_GAMMA) + second)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of `texts`, with a newline after each text, and the text offsets."""
    decoded = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    joined = "\n".join([""] * _MARGIN + decoded + [""] * _MARGIN)
    offsets = lengths_to_offsets([len(text) + 1 for text in decoded]) + _MARGIN
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), offsets


def translate(
    codes: np.ndarray, mapping: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply `mapping` to every character through a lookup table, calling it once per distinct character."""
    present = np.zeros(max(128, int(codes.max(initial=0)) + 1), bool)
    present[:128] = present[codes[codes > 127]] = True
    table = np.zeros(len(present), dtype)
    table[present] = [mapping(chr(code)) for code in np.flatnonzero(present).tolist()]
    return table.take(codes)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of True. The first and last entries must be False."""
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return edges[::2], edges[1::2]


class Words:
    """Lowercased words, defined as runs of characters matching `is_word_char`. `counts` holds each text's word count."""

    def __init__(
        self, codes: np.ndarray, offsets: np.ndarray, is_word_char: CharPredicate
    ):
        space = ord(" ")
        self.codes = translate(
            codes,
            lambda character: (
                lowercase_code_point(character) if is_word_char(character) else space
            ),
            np.uint32,
        )
        self.starts, self.ends = find_runs(self.codes != space)
        self.counts = np.diff(np.searchsorted(self.starts, offsets))
        # Prefix sums of a polynomial hash allow any substring to be fingerprinted in constant time.
        self._powers = np.cumprod(np.full(len(codes), _GOLDEN_GAMMA, np.uint64))
        self._sums = np.cumsum(self.codes * self._powers)
        self._scale = np.uint64(pow(_GOLDEN_GAMMA, -len(codes), 2**64))

    def fingerprints(
        self, starts: np.ndarray | None = None, ends: np.ndarray | None = None
    ) -> np.ndarray:
        """Fingerprint each word, or the spans from `starts` to `ends` if given. Separators are hashed as spaces."""
        if starts is None:
            starts, ends = self.starts, self.ends
        return mix64(
            (self._sums[ends - 1] - self._sums[starts - 1])
            * self._powers[-starts]
            * self._scale
        )

    def spelled(self, indices: np.ndarray) -> list[str]:
        joined = self.codes.tobytes().decode("utf-32-le")
        return [
            joined[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]


def split_words(texts: pa.Array, is_word_char: CharPredicate) -> Iterator[Words]:
    """Tokenize `texts` lazily, yielding one `Words` per chunk."""
    return (
        Words(*to_code_points(texts[chunk]), is_word_char)
        for chunk in split_by_size(row_sizes(texts), SLICE_BYTES)
    )


def word_fingerprints(
    texts: pa.Array, is_word_char: CharPredicate
) -> tuple[np.ndarray, np.ndarray]:
    """Return all word fingerprints in order and each text's word count. Requires at least one text."""
    fingerprints, counts = zip(
        *(
            (words.fingerprints(), words.counts)
            for words in split_words(texts, is_word_char)
        )
    )
    return np.concatenate(fingerprints), np.concatenate(counts)


def dictionary(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `fingerprints`, returning the sorted distinct values and each input's index into them."""
    encoded = pa.array(fingerprints).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks[encoded.indices.to_numpy()]
