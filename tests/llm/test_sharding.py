import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from shortlist.llm import jobs
from shortlist.llm.sharding import assign_shards, partition_by_differencing
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_df, edge_case_documents


def shard_sizes(rows: list) -> list[int]:
    return sorted(
        np.bincount([row.shard for row in rows], [row.size for row in rows])
        .astype(int)
        .tolist()
    )


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_differencing_matches_worked_example():
    # Differencing steps: 8 - 7 = 1, 6 - 5 = 1, 4 - 1 = 3, 3 - 1 = 2.
    assert sorted(
        np.bincount(partition_by_differencing([8, 7, 6, 5, 4], [0, 0]), [8, 7, 6, 5, 4])
    ) == [14, 16]
    assert (
        partition_by_differencing([5, 3], [0, 10, 2]) == [0, 2]
        and partition_by_differencing([], [0, 0]) == []
    )


def test_differencing_loads_match_reference_implementation():
    rng = random.Random(0)
    for n_shards in (1, 2, 3, 7):
        sizes, initial_loads = (
            [rng.randrange(10**9) for _ in range(count)] for count in (60, n_shards)
        )
        partials = [np.array([size] + [0] * (n_shards - 1)) for size in sizes] + [
            np.array(initial_loads)
        ]
        while len(partials) > 1:
            *partials, second_widest, widest = sorted(partials, key=np.ptp)
            partials.append(np.sort(widest) + np.sort(second_widest)[::-1])
        assert sorted(
            np.bincount(partition_by_differencing(sizes, initial_loads), sizes)
            + initial_loads
        ) == sorted(partials[0])


def test_differencing_balances_better_than_greedy_assignment():
    rng = random.Random(0)
    sizes = [rng.randrange(10_000, 1_000_000) for _ in range(500)]
    greedy_loads = np.zeros(8)
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.argmin()] += size
    assert (
        np.ptp(np.bincount(partition_by_differencing(sizes, [0] * 8), sizes))
        < np.ptp(greedy_loads) / 10
    )


def test_balances_skewed_groups_across_tasks_regardless_of_partitioning(
    spark, like_a_cluster
):
    rng = random.Random(0)
    rows = [(doc_id, f"{doc_id} {'x' * rng.randrange(200)}") for doc_id in range(2400)]
    rows += [(3000 + i, "y" * 99) for i in range(1200)] + [
        (5000 + i, "z" * 99) for i in range(400)
    ]
    sharded_df = assign_shards(make_df(spark, rows), 5, groups_per_task=300)

    *other_sizes, max_size = shard_sizes(sharded_df.collect())
    assert max_size == 120_000 and other_sizes[-1] - other_sizes[0] <= 16
    assert_contiguous_slots(sharded_df.collect())
    assert collect_sorted_rows(
        assign_shards(make_df(spark, rows[::-1], partitions=1), 5, groups_per_task=300)
    ) == collect_sorted_rows(sharded_df)


def test_groups_edge_case_rows_by_custom_column(spark):
    docs_df = make_df(spark, edge_case_documents())
    rows = assign_shards(
        docs_df, 4, group=F.col("source"), carry=["source", "shard"]
    ).collect()
    assert sorted(repr(row.doc_id) for row in rows) == sorted(
        repr(row[0]) for row in edge_case_documents()
    )
    assert (
        len({(row.source, row.shard) for row in rows})
        == len({row.shard for row in rows})
        == 2
    )
    assert_contiguous_slots(rows)
    assert assign_shards(make_df(spark, []), 4).count() == 0


def test_job_colocates_duplicate_texts_in_balanced_shards(
    spark, corpus_dir, corpus_database
):
    texts = dict(
        corpus_database.sql("SELECT doc_id, encode(text) FROM documents").fetchall()
    )
    rows = jobs.balanced_shards(spark, corpus_dir).collect()
    actual = sorted(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    )
    assert actual == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert len(shard_sizes(rows)) == 16 and np.ptp(shard_sizes(rows)) <= 8
    assert_contiguous_slots(rows)
