"""Assign indivisible groups to size-balanced shards using Karmarkar-Karp differencing.

Each group starts as a partial partition with one non-empty subset. The two partial partitions with the largest
spread are merged, pairing the largest subset of one with the smallest of the other, until only one remains.

The algorithm is sequential, so groups are hashed into buckets (the `portion` column) that run in parallel. No single
bucket could offset a very large group, so groups are processed in tiers of decreasing size. The imbalance left by
earlier tiers is split across the next tier's buckets, where it enters the algorithm as an extra partial partition.
The last bucket of each tier runs after the others, so it can absorb their combined residual imbalance.
"""

import heapq
import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.tables import group_round_robin, stored_size, text_digest
from shortlist.operators.joins import lookup_join
from shortlist.operators.numbering import number_rows_by_group
from shortlist.sources.storage import materialize

# The last tier holds groups up to this multiple of the mean size. Each earlier tier's bound grows by the same factor.
_TIER_RATIO = 16

_NO_ITEM = -1


def partition_by_differencing(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Return the shard index for each item in `sizes`, given the shards' existing `loads`."""
    n_items, n_shards = len(sizes), len(loads)
    # A subset is (load, root), where the root is its highest member index. Indices from `n_items` up denote shards.
    partials = [[(size, item)] for item, size in enumerate(sizes)]
    partials.append(
        sorted(
            ((load, n_items + shard) for shard, load in enumerate(loads)), reverse=True
        )
    )

    def pad(subsets: list) -> list:
        return subsets + [(0, _NO_ITEM)] * (n_shards - len(subsets))

    heap = [
        (pad(subsets)[-1][0] - subsets[0][0], tiebreaker, subsets)
        for tiebreaker, subsets in enumerate(partials)
    ]
    heapq.heapify(heap)
    parent = list(range(n_items + n_shards))
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        subsets = []
        for (load, root), (other_load, other_root) in zip(
            pad(first), reversed(pad(second))
        ):
            min_root, max_root = (
                (root, other_root) if root < other_root else (other_root, root)
            )
            if min_root != _NO_ITEM:
                parent[min_root] = max_root
            subsets.append((load + other_load, max_root))
        subsets.sort(reverse=True)
        heapq.heappush(heap, (subsets[-1][0] - subsets[0][0], tiebreaker, subsets))
    for item in reversed(range(n_items)):
        parent[item] = parent[parent[item]]
    return [root - n_items for root in parent[:n_items]]


def _assign_portions(
    bucketed: DataFrame, n_buckets: int, loads: Sequence[int]
) -> DataFrame:
    """Assign each bucket's groups to shards, balancing against a 1/`n_buckets` share of the imbalance in `loads`."""
    excess = [load - min(loads) for load in loads]

    def assign_bucket(key: tuple, bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("key")
        initial_loads = [(load + key[0].as_py()) // n_buckets for load in excess]
        shards = pa.array(
            partition_by_differencing(bucket["bytes"].to_pylist(), initial_loads),
            pa.int32(),
        )
        return bucket.select(["key", "bytes"]).append_column("shard", shards)

    return materialize(
        group_round_robin(bucketed, "portion", n_buckets).applyInArrow(
            assign_bucket, "key binary, bytes bigint, shard int"
        )
    )


def balance_groups(groups: DataFrame, n_shards: int, groups_per_task: int) -> DataFrame:
    """Assign a `shard` to each group (`key`, `bytes`), balancing total bytes across shards."""
    groups = materialize(groups)
    mean_bytes = (
        groups.agg(F.sum("bytes") / F.greatest(F.count("*"), F.lit(1))).first()[0]
        or 1.0
    )
    tiered = groups.withColumn(
        "tier",
        F.greatest(
            F.lit(0), F.floor(F.log(float(_TIER_RATIO), F.col("bytes") / mean_bytes))
        ),
    )
    loads = [0] * n_shards
    assignments = [groups.limit(0).withColumn("shard", F.lit(0))]
    for tier, count in sorted(tiered.groupBy("tier").count().collect(), reverse=True):
        n_buckets = math.ceil(count / groups_per_task)
        bucketed = tiered.filter(F.col("tier") == tier).selectExpr(
            "*", f"int(pmod(xxhash64(key), {n_buckets})) AS portion"
        )
        passes = [("portion > 0", n_buckets)] * (n_buckets > 1) + [("portion = 0", 1)]
        for predicate, n_shares in passes:
            assignments.append(
                _assign_portions(bucketed.filter(predicate), n_shares, loads)
            )
            for shard, added_bytes in (
                assignments[-1].groupBy("shard").sum("bytes").collect()
            ):
                loads[shard] += added_bytes
    return reduce(DataFrame.unionByName, assignments).drop("bytes")


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | None = None,
    carry: Sequence[Column | str] = (),
    groups_per_task: int = 32768,
) -> DataFrame:
    """Return `doc_id`, `size` in bytes, `shard` and `slot` in that shard for each row of `docs` (`doc_id`, `text`).

    Rows with the same `group` key (the text by default) get the same shard and adjacent slots. Slots are contiguous
    and start at 0. `carry` lists passthrough columns; other columns of `docs` are ignored. A group larger than the
    mean shard size gets its own shard. The result is independent of how `docs` is partitioned.

    Null text is treated as empty and has size 1. A null key forms a regular group. Duplicate rows and rows with a
    null id each get a slot, ordered by id. Even for very long texts, only the size and digest are shuffled. Ties in
    group size are broken by digest. Empty input yields empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    group_key = (
        text_digest()
        if group is None
        else F.unhex(F.sha2(F.to_json(F.array(group)), 256))
    )
    projection = (
        F.struct("doc_id", *carry).alias("doc"),
        stored_size().alias("size"),
        group_key.alias("key"),
    )
    keyed_docs = materialize(docs.select(*projection))
    assignments = balance_groups(
        keyed_docs.groupBy("key").agg(F.sum("size").alias("bytes")),
        n_shards,
        groups_per_task,
    )
    numbered = number_rows_by_group(
        lookup_join(keyed_docs, assignments, "key"),
        ["shard"],
        ["key", "doc.doc_id"],
        "slot",
    )
    base_cols = ["doc_id", "size", "shard", "slot"]
    passthrough_cols = [
        name
        for name in keyed_docs.schema["doc"].dataType.names
        if name.lower() not in base_cols
    ]
    return numbered.select(
        "doc.doc_id",
        *base_cols[1:],
        *(F.col("doc")[name].alias(name) for name in passthrough_cols),
    )
