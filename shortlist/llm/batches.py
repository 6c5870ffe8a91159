"""Utilities for resizing Arrow record batches and processing them as ragged arrays."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that a slice's per-character arrays fit in the CPU cache.
SLICE_BYTES = 2**18

# Fixed per-row overhead, so that empty strings also count towards the slice size.
_ROW_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which all `columns` are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices. A slice may exceed `target_size`, but by less than its last item's size."""
    return (
        slice(start, stop)
        for start, stop in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // target_size)
        )
    )


def count_pairs(
    group_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group id, code) pairs and their counts. Both values must fit in 32 bits."""
    packed_pairs = np.sort(group_ids.astype(np.int64) << 32 | codes)
    offsets = run_offsets(packed_pairs)
    distinct = packed_pairs[offsets[:-1]]
    return distinct >> 32, distinct & (2**32 - 1), np.diff(offsets)


def lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `queries` found in the sorted `keys`, and the position of each one's first match."""
    positions = np.searchsorted(keys, queries)
    matched_indices = (
        np.flatnonzero(keys.take(positions, mode="clip") == queries)
        if len(keys)
        else positions[:0]
    )
    return matched_indices, positions[matched_indices]


def row_sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy() + _ROW_BYTES


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch has about `target_bytes` in `column`. Oversized values are never split."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(row_sizes(batch[column]))
        start = 0
        while start < len(batch):
            stop = min(
                len(batch), np.searchsorted(offsets, offsets[start] + remaining_bytes)
            )
            pending.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches until each has at least `min_rows` rows. The last batch may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one iterator of batches per key. The input must be sorted by the numeric column `key_col`."""
    chunks = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(batch[key_col].to_numpy()))
    )
    return (
        group for _, group in groupby(chunks, lambda chunk: chunk[key_col][0].as_py())
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans multiple batches. The input must be sorted by the numeric column `key_col`."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        last_group_start = run_offsets(keys)[-2]
        if last_group_start or (
            pending and pending[-1][key_col][-1].as_py() != keys[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap `data` as a zero-copy Arrow binary array, with values delimited by the element `offsets`."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
