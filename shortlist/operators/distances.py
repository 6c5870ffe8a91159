"""Task-level nearest-neighbour operations on Arrow batches: compare two blocks or merge top-k lists."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shortlist.functions.vectors import to_matrix, unit_rows

# Approximate number of distances computed at a time within a tile.
_DISTANCES_PER_BATCH = 2**21


@dataclass(frozen=True)
class Metric:
    """A distance metric: either cosine distance (1 for a zero vector) or the negated dot product."""

    cosine: bool
    dtype: type = np.float64
    decimals: int | None = None

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to a matrix, normalizing rows for cosine so that dot products give similarities."""
        matrix = to_matrix(vectors, self.dtype)
        return unit_rows(matrix) if self.cosine else matrix

    def distance(self, similarity: np.ndarray) -> np.ndarray:
        distance = (
            (1 - similarity.astype(float)).clip(0, 2)
            if self.cosine
            else -similarity.astype(float)
        )
        return distance if self.decimals is None else distance.round(self.decimals)

    def least_similarity(self, distance: np.ndarray) -> np.ndarray:
        """Return a lower bound on the similarity of any item within `distance`, allowing for rounding."""
        tolerance = 0 if self.decimals is None else 10.0**-self.decimals
        return (
            np.where(distance < 2, 1 - distance - tolerance, -2)
            if self.cosine
            else -distance - tolerance
        )


# Rounding makes equal angles tie exactly, regardless of vector magnitude.
COSINE = Metric(cosine=True, decimals=9)
FAST_COSINE = Metric(cosine=True, dtype=np.float32, decimals=7)
DOT = Metric(cosine=False)


def _first_k_per_group(
    group_ids: np.ndarray, n_groups: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the first `k` entries per group and their list offsets. `group_ids` must be sorted."""
    counts = np.bincount(group_ids, minlength=n_groups)
    ranks = np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids]
    return ranks < k, np.concatenate([[0], np.cumsum(np.minimum(counts, k))]).astype(
        np.int32
    )


def _to_neighbour_lists(
    queries: pa.RecordBatch, offsets: np.ndarray, ids: pa.Array, distances: np.ndarray
) -> pa.RecordBatch:
    to_lists = partial(pa.ListArray.from_arrays, offsets)
    return pa.record_batch(
        {
            "id": queries["id"],
            "neighbours": to_lists(ids),
            "distances": to_lists(distances),
            "tile": queries["tile"],
        }
    )


def top_k_lower_bound(similarities: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's k-th largest value: the k-th largest maximum over small groups."""
    n_queries, n_items = similarities.shape
    if n_items <= k:
        return np.full(n_queries, -np.inf)
    group_size = max(1, n_items // (16 * k))
    grouped = similarities[:, : n_items - n_items % group_size].reshape(
        n_queries, group_size, -1
    )
    return np.partition(grouped.max(axis=1), -k, axis=1)[:, -k]


def _get_probed_items(
    queries: pa.RecordBatch, clusters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of items in clusters probed by any query, and a per-query mask over those items."""
    probes = queries["clusters"]
    is_probed = np.zeros(
        (len(queries), max(clusters.max(), pc.max(probes.flatten()).as_py()) + 1), bool
    )
    is_probed[
        pc.list_parent_indices(probes).to_numpy(), probes.flatten().to_numpy()
    ] = True
    probed_idx = np.flatnonzero(is_probed.any(axis=0)[clusters])
    return probed_idx, is_probed.take(clusters[probed_idx], axis=1)


def _search_batch(
    queries: pa.RecordBatch,
    ids: pa.Array,
    items: np.ndarray,
    clusters: np.ndarray | None,
    k: int,
    metric: Metric,
) -> pa.RecordBatch:
    def is_within(max_distance: np.ndarray) -> np.ndarray:
        threshold = np.maximum(
            metric.least_similarity(max_distance), np.finfo(metric.dtype).min
        ).astype(metric.dtype)
        return similarities >= threshold[:, None]

    if clusters is not None:
        probed_idx, probe_mask = _get_probed_items(queries, clusters)
        ids = ids.take(probed_idx)
        items = items[probed_idx]
    similarities = metric.matrix(queries["vector"]) @ items.T
    if "excluded" in queries.column_names:
        excluded_idx = pc.index_in(queries["excluded"].flatten(), ids)
        query_idx = pc.list_parent_indices(queries["excluded"]).filter(
            excluded_idx.is_valid()
        )
        similarities[query_idx.to_numpy(), excluded_idx.drop_null().to_numpy()] = (
            -np.inf
        )
    bounds, candidate_mask = np.inf, None
    if "bound" in queries.column_names:
        bounds = np.fmin(np.inf, queries["bound"].to_numpy(zero_copy_only=False))
        candidate_mask = (
            is_within(bounds) if clusters is None else is_within(bounds) & probe_mask
        )
    # When tight bounds leave few candidates, sorting them is cheaper than finding each query's k-th similarity.
    if candidate_mask is None or np.count_nonzero(candidate_mask) > k * len(queries):
        if clusters is not None:
            np.copyto(similarities, -np.inf, where=~probe_mask)
        candidate_mask = is_within(
            np.fmin(metric.distance(top_k_lower_bound(similarities, k)), bounds)
        )

    # Sort only the candidates. Items are in id order and the sort is stable, so ties are broken by id.
    flat_idx = np.flatnonzero(candidate_mask)
    query_idx = flat_idx // len(items)
    distances = metric.distance(similarities.ravel()[flat_idx])
    top_k_mask, offsets = _first_k_per_group(query_idx, len(queries), k)
    top_k_idx = np.lexsort((distances, query_idx))[top_k_mask]
    return _to_neighbour_lists(
        queries,
        offsets,
        ids.take(flat_idx[top_k_idx] % len(items)),
        distances[top_k_idx],
    )


def search_tile(queries: pa.Table, items: pa.Table, k: int, metric: Metric) -> pa.Table:
    """Return the `k` nearest items for each query.

    Optional query columns are `excluded` (item ids to skip), `bound` (maximum distance) and `clusters` (to probe).
    """
    if not len(queries):
        return pa.table({})
    if not len(items):
        (batch,), offsets = queries.combine_chunks().to_batches(), np.zeros(
            len(queries) + 1, np.int32
        )
        return pa.table(
            _to_neighbour_lists(
                batch, offsets, items["id"].combine_chunks(), np.empty(0)
            )
        )
    items = items.sort_by("id")
    ids = items["id"].combine_chunks()
    matrix = metric.matrix(items["vector"])
    clusters = (
        items["cluster"].to_numpy() if "clusters" in queries.column_names else None
    )
    if clusters is not None:
        # Queries with the same first cluster probe similar clusters, so batching them together scans fewer items.
        queries = queries.take(
            pc.sort_indices(pc.list_element(queries["clusters"], 0))
        ).combine_chunks()
    batches = queries.to_batches(
        max_chunksize=max(1, _DISTANCES_PER_BATCH // len(items))
    )
    return pa.Table.from_batches(
        [_search_batch(batch, ids, matrix, clusters, k, metric) for batch in batches]
    )


def keep_nearest(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Sort each row's `neighbours` by distance and id, and keep the first `k`."""
    for batch in batches:
        query_idx = pc.list_parent_indices(batch["distances"])
        ids = batch["neighbours"].flatten()
        distances = batch["distances"].flatten()
        entries = pa.record_batch(
            {"owner": query_idx, "distance": distances, "id": ids}
        )
        order = pc.sort_indices(
            entries, [(name, "ascending") for name in entries.column_names]
        ).to_numpy()
        top_k_mask, offsets = _first_k_per_group(query_idx.to_numpy(), len(batch), k)
        yield _to_neighbour_lists(
            batch,
            offsets,
            ids.take(order[top_k_mask]),
            distances.to_numpy()[order[top_k_mask]],
        )


def merge_neighbour_batches(
    first: pa.RecordBatch, second: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Merge two lists per query into its `k` nearest. Both batches must have the same queries in the same order."""
    interleaved = pa.concat_batches([first, second]).take(
        np.arange(2 * len(first)).reshape(2, -1).T.ravel()
    )
    ids = interleaved["neighbours"]
    distances = interleaved["distances"].flatten()
    return next(
        keep_nearest(
            [
                _to_neighbour_lists(
                    first, ids.offsets.to_numpy()[::2], ids.flatten(), distances
                )
            ],
            k,
        )
    )


class TopKAccumulator:
    """Accumulate each query's `k` nearest items across item blocks. Queries are indexed from 0."""

    def __init__(self, n_queries: int, k: int, id_type: pa.DataType):
        self._k = k
        self._least = np.full((n_queries, k), np.inf)
        self._entries = [
            pa.record_batch(
                {
                    "owner": np.arange(0),
                    "distance": np.empty(0),
                    "id": pa.array([], id_type),
                }
            )
        ]

    @property
    def bounds(self) -> np.ndarray:
        """Each query's k-th smallest distance so far. Items further away cannot enter its top k."""
        return self._least[:, -1]

    def add(self, batch: pa.RecordBatch) -> None:
        """Add the neighbour lists from one block. The `id` column must hold the query index."""
        batch = batch.filter(pc.greater(batch["distances"].value_lengths(), 0))
        if not len(batch):
            return
        query_idx = batch["id"].to_numpy()
        lengths = batch["distances"].value_lengths().to_numpy()
        distances = batch["distances"].flatten().to_numpy()
        padded = np.full((len(batch), lengths.max()), np.inf)
        padded[np.arange(lengths.max()) < lengths[:, None]] = distances
        self._least[query_idx] = np.partition(
            np.hstack([self._least[query_idx], padded]), self._k - 1
        )[:, : self._k]
        entries = {
            "owner": np.repeat(query_idx, lengths),
            "distance": distances,
            "id": batch["neighbours"].flatten(),
        }
        self._entries.append(pa.record_batch(entries))
        if sum(map(len, self._entries)) > 3 * self._least.size:
            candidates = self._within_bounds()
            # Items tied at the k-th distance can only be pruned by sorting.
            self._entries = [
                (
                    self._first(candidates)[0]
                    if len(candidates) > 2 * self._least.size
                    else candidates
                )
            ]

    def _within_bounds(self) -> pa.RecordBatch:
        entries = pa.concat_batches(self._entries)
        return entries.filter(
            entries["distance"].to_numpy() <= self.bounds[entries["owner"].to_numpy()]
        )

    def _first(self, entries: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        order = pc.sort_indices(
            entries, [(name, "ascending") for name in entries.column_names]
        ).to_numpy()
        top_k_mask, offsets = _first_k_per_group(
            entries["owner"].to_numpy()[order], len(self._least), self._k
        )
        return entries.take(order[top_k_mask]), offsets

    def lists(self, queries: pa.Table) -> pa.Table:
        """Return the neighbour lists for `queries`, which must be ordered by query index."""
        (entries, offsets), (batch,) = (
            self._first(self._within_bounds()),
            queries.combine_chunks().to_batches(),
        )
        return pa.table(
            _to_neighbour_lists(
                batch, offsets, entries["id"], entries["distance"].to_numpy()
            )
        )


def rerank_tile(queries: pa.Table, items: pa.Table, k: int, metric: Metric) -> pa.Table:
    """Compare each query with only its `candidates` and return the `k` nearest.

    Candidates reference items by the `number` column, whose values should span a narrow range.
    """
    if not len(queries):
        return pa.table({})
    items, results = items.sort_by("id"), []
    ids = items["id"].combine_chunks()
    matrix = metric.matrix(items["vector"])
    numbers = items["number"].to_numpy()
    idx_by_number = np.zeros(np.ptp(numbers) + 1, np.intp)
    idx_by_number[numbers - numbers.min()] = np.arange(len(numbers))
    for batch in queries.to_batches(
        max_chunksize=max(1, _DISTANCES_PER_BATCH // (8 * k))
    ):
        query_idx = pc.list_parent_indices(batch["candidates"]).to_numpy()
        item_idx = idx_by_number[
            batch["candidates"].flatten().to_numpy() - numbers.min()
        ]
        per_query = zip(
            np.split(item_idx, np.searchsorted(query_idx, np.arange(1, len(batch)))),
            metric.matrix(batch["vector"]),
        )
        distances = metric.distance(
            np.concatenate(
                [matrix.take(idx, axis=0) @ query for idx, query in per_query]
            )
        )
        top_k_mask, offsets = _first_k_per_group(query_idx, len(batch), k)
        top_k_idx = np.lexsort((item_idx, distances, query_idx))[top_k_mask]
        results.append(
            _to_neighbour_lists(
                batch, offsets, ids.take(item_idx[top_k_idx]), distances[top_k_idx]
            )
        )
    return pa.Table.from_batches(results)
