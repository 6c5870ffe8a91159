"""Test the executor-side array helpers against pure Python equivalents."""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shortlist.llm.batches import (
    lengths_to_offsets,
    split_batches_by_bytes,
    align_batches_to_groups,
)
from shortlist.llm.stupid_backoff import encode_varints, decode_varints
from shortlist.llm.words import (
    dictionary,
    is_letter_or_digit,
    is_visible,
    word_fingerprints,
)

fast_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


@fast_settings
@given(st.lists(st.text("aAbБб1 \n. 😀", max_size=30), min_size=1, max_size=8))
def test_fingerprints_are_equal_iff_words_are_equal(texts):
    for is_word_char, pattern in ((is_visible, r"\S+"), (is_letter_or_digit, r"\w+")):
        words = [re.findall(pattern, text.lower()) for text in texts]
        fingerprints, counts = word_fingerprints(pa.array(texts), is_word_char)
        assert counts.tolist() == list(map(len, words))
        expected = [
            word_fingerprints(pa.array([word]), is_word_char)[0][0]
            for text in words
            for word in text
        ]
        assert fingerprints.tolist() == expected
        distinct, codes = dictionary(fingerprints)
        assert (
            len(distinct) == len({word for text in words for word in text})
            and distinct[codes].tolist() == expected
        )


@fast_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=6), max_size=6))
def test_varints_round_trip(groups):
    values = np.array([value for group in groups for value in group], np.int64)
    offsets = lengths_to_offsets(list(map(len, groups)))
    decoded = decode_varints(pa.chunked_array([encode_varints(values, offsets)]))
    assert (decoded[0].tolist(), decoded[1].tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@fast_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.none() | st.text(max_size=80)), max_size=30
    ),
    st.integers(1, 7),
)
def test_rebatching_preserves_rows_and_does_not_split_groups(rows, batch_size):
    rows = [
        {"key": key, "text": text} for key, text in sorted(rows, key=lambda row: row[0])
    ]
    table = pa.Table.from_pylist(
        rows, pa.schema({"key": pa.int64(), "text": pa.string()})
    )
    batches = list(
        align_batches_to_groups(
            split_batches_by_bytes(table.to_batches(batch_size), "text", 100), "key"
        )
    )
    assert [row for batch in batches for row in batch.to_pylist()] == rows
    keys = [key for batch in batches for key, _ in groupby(batch["key"].to_pylist())]
    assert len(keys) == len(set(keys))
