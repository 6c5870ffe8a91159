"""Batch tokenization that produces the same token ids as the `tokenizers` library.

Byte-level BPE encodes each word independently, and most words in a corpus are duplicates. Texts are therefore split
at boundaries where the tokenizer is guaranteed to split too, and each distinct chunk is encoded once. Plain words are
encoded by `tiktoken` with the same vocabulary, which is several times faster, after verifying that the ids will match.
"""

import json
import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.models import BPE

from shortlist.llm.batches import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A plain word is a space or newline followed by Latin or Cyrillic letters. `_PLAIN_PIECE` splits a sequence of plain
# words the way a byte-level pre-tokenizer does.
_PLAIN_WORD = "^[ \n][A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
_PLAIN_PIECE = "\n| ?[^ \n]+"

# A byte-level vocabulary maps printable bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]


def _pretokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into chunks where whitespace follows non-whitespace or punctuation follows a letter."""
    content, offsets = from_binary_array(texts)
    prev_byte, next_byte = content[:-1], content[1:]
    is_non_space = prev_byte - 0x21 < 0x5E
    is_letter = (prev_byte | 0x20) - ord("a") < 26
    # Two-byte characters with a lead byte of 0xC3 or above are never whitespace. Those with lead byte 0xC3 are
    # letters, except for the multiplication and division signs.
    is_non_space[1:] |= prev_byte[:-1] - 0xC3 < 0x1D
    is_letter[1:] |= (prev_byte[:-1] == 0xC3) & (prev_byte[1:] | 0x20 != 0xB7)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_non_space & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    ) | is_letter & (next_byte > ord(" ")) & (next_byte < ord("0"))
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(content, chunk_offsets), np.searchsorted(
        chunk_offsets, offsets
    )


def _splits_at_word_boundaries(definition: dict) -> bool:
    """Return whether the tokenizer is a byte-level BPE whose tokens never span `_pretokenize` chunk boundaries."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    added_texts = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        expected_pre_tokenizer.items() <= (definition["pre_tokenizer"] or {}).items()
        and definition["normalizer"] is None
        and model["type"] == "BPE"
        and not any(
            model.get(key)
            for key in (
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        )
        and all(token["content"].startswith("<") for token in added_tokens)
        and not any(
            token[key]
            for token in added_tokens
            for key in ("lstrip", "rstrip", "single_word")
        )
        and len(_pretokenize(added_texts)[0]) == len(added_texts)
    )


def _build_bpe_model(model: dict) -> BPE:
    """Build only the BPE model. Parsing the full tokenizer uses far more memory, which the process never releases."""
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    options = {
        key: model[key]
        for key in ("dropout", "unk_token", "fuse_unk", "byte_fallback")
        if model.get(key)
    }
    return BPE(model["vocab"], merges, cache_capacity=0, **options)


def _ids_follow_merge_order(definition: dict) -> bool:
    """Return whether greedily merging the pair with the lowest resulting id is equivalent to applying the merge list.

    This holds if ids increase in merge order and the bytes of every multi-byte token merge back into that token.
    """
    vocab = definition["model"]["vocab"]
    tokenize = _build_bpe_model(definition["model"]).tokenize
    merged_tokens = [
        "".join(pair).replace(" ", "") for pair in definition["model"]["merges"]
    ]
    regular_tokens = set(vocab).difference(
        token["content"] for token in definition["added_tokens"]
    )
    sorted_by_id = sorted(
        (token for token in regular_tokens if len(token) > 1), key=vocab.get
    )
    return (
        merged_tokens == sorted_by_id
        and len(regular_tokens) - len(merged_tokens) == 256
        and all(len(tokenize(token)) == 1 for token in merged_tokens)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition` and its `ranks` by token bytes (None if chunked encoding is not safe)."""

    definition: str
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Load the tokenizer file at `path`, or the default tokenizer in TOKENIZER_DIR."""
        raw_json = Path(
            path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
        ).read_text(encoding="utf-8")
        definition = json.loads(raw_json)
        byte_decoder = dict(enumerate(_UNPRINTABLE_BYTES, 0x100))
        if not (
            _splits_at_word_boundaries(definition)
            and _ids_follow_merge_order(definition)
        ):
            return cls(raw_json, None)
        added_ids = {token["id"] for token in definition["added_tokens"]}
        regular_tokens = (
            (token, id)
            for token, id in definition["model"]["vocab"].items()
            if id not in added_ids
        )
        return cls(
            raw_json,
            {
                token.translate(byte_decoder).encode("latin-1"): id
                for token, id in regular_tokens
            },
        )


class TokenEncoder:
    """Encodes texts to the same ids as tokenizing each one whole, without added special tokens, truncation or padding.

    Encoded chunks are cached until the chunks reach `cache_bytes`. There is no eviction, as frequent chunks appear early.
    """

    def __init__(self, vocabulary: Vocabulary, cache_bytes: int = 2**23):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._ranks = vocabulary.ranks
        self._memory_bytes = cache_bytes
        self._seen = pa.array([], pa.string())
        self._seen_ids = self._encode_each(self._seen)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self._ranks:
            self._merger = tiktoken.Encoding(
                "", pat_str=_PLAIN_PIECE, mergeable_ranks=self._ranks, special_tokens={}
            )
            self._token_bytes = np.zeros(max(self._ranks.values()) + 1, np.int32)
            self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))

    def _encode_each(self, strings: pa.Array) -> pa.LargeListArray:
        encoded = [
            self._tokenizer.encode(string, add_special_tokens=False).ids
            for string in strings.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(list(map(len, encoded))), ids
        )

    def _encode_plain(self, words: pa.Array) -> pa.LargeListArray:
        content, offsets = from_binary_array(words)
        ids = self._merger.encode_to_numpy(
            content.tobytes().decode(), disallowed_special=()
        )
        # Recover word boundaries by matching cumulative token byte lengths to the word offsets.
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encode_distinct(
        self, chunks: pa.Array
    ) -> tuple[pa.LargeListArray, np.ndarray]:
        """Return the token ids of all cached and new chunks, and the index of each input chunk in that array."""
        cache_matches = pc.index_in(self._seen, chunks).fill_null(-1).to_numpy()
        indices = np.full(len(chunks), -1)
        indices[cache_matches[cache_matches >= 0]] = np.flatnonzero(cache_matches >= 0)
        misses = np.flatnonzero(indices < 0)
        is_plain = pc.match_substring_regex(chunks.take(misses), _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._seen
        ) + np.arange(len(misses))
        plain_chunks = chunks.take(misses[is_plain])
        other_chunks = chunks.take(misses[~is_plain])
        ids = pa.concat_arrays(
            [
                self._seen_ids,
                self._encode_plain(plain_chunks),
                self._encode_each(other_chunks),
            ]
        )
        if self._seen.nbytes < self._memory_bytes:
            self._seen, self._seen_ids = (
                pa.concat_arrays([self._seen, plain_chunks, other_chunks]),
                ids,
            )
        return ids, indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of `texts` and each text's offset. `texts` must not contain nulls."""
        if not self._ranks:
            encoded = self._encode_each(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        chunks, text_offsets = _pretokenize(texts)
        dict_encoded = chunks.dictionary_encode()
        chunk_tokens, indices = self._encode_distinct(
            dict_encoded.dictionary.cast(pa.string())
        )
        token_offsets = chunk_tokens.offsets.to_numpy()
        codes = dict_encoded.indices.to_numpy()
        starts = token_offsets[indices][codes]
        lengths = np.diff(token_offsets)[indices][codes]
        return (
            chunk_tokens.values.to_numpy()[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )
