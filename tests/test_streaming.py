"""Test that incremental results match a full recompute regardless of batch boundaries or interruptions."""

import datetime
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from shortlist.sources import keyed_table
from shortlist.sources.keyed_table import KeyedTable, bucket_expr
from shortlist.sources.tables import Tables
from shortlist.streaming import jobs, views
from tests.awkward import CRAWLER_USER_ID, generate_edge_case_tables, write_table
from tests.compare import assert_same_rows, run_reference_query, collect_sorted_rows

ONE_FILE_PER_BATCH = jobs.StreamSettings(files_per_batch=1)


def fail_once_after(
    monkeypatch, target_class: type, method_name: str, version: int
) -> None:
    """Patch a write method to raise once, immediately after it writes `version`."""
    original_method = getattr(target_class, method_name)

    def write_then_fail(self, df, write_version):
        result = original_method(self, df, write_version)
        if write_version == version:
            monkeypatch.setattr(target_class, method_name, original_method)
            raise OSError("stopped by the test")
        return result

    monkeypatch.setattr(target_class, method_name, write_then_fail)


def test_stream_sessionize_handles_single_file_and_empty_input(
    spark, awkward_dir, empty_dir
):
    for data_dir in (awkward_dir, empty_dir):
        assert_same_rows(
            jobs.stream_sessionize(spark, data_dir),
            run_reference_query("stream_sessionize", data_dir),
        )


def test_running_stream_processes_new_files(spark, awkward_dir, tmp_path):
    feed = generate_edge_case_tables()["action_feed"]
    feed_dir = tmp_path / "action_feed.parquet"
    write_table(feed[:500], "action_feed", feed_dir / "first.parquet")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_sessionize,
            spark,
            str(tmp_path),
            pace=jobs.StreamSettings(every_seconds=1),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_table(feed[500:], "action_feed", feed_dir / ".arriving")
            (feed_dir / ".arriving").rename(feed_dir / "second.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        future.result(), run_reference_query("stream_sessionize", awkward_dir)
    )


def test_small_batch_scans_only_affected_state_partitions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    feed_df = Tables(spark, awkward_dir).read("action_feed")
    view = views.Sessions(spark, str(tmp_path))
    small_batch_filter = f"user_id <=> '{CRAWLER_USER_ID}' AND event_id % 2 = 0"
    view.update(feed_df.filter(f"NOT ({small_batch_filter})"), 1)
    scanned_partitions = set()
    original_scan = KeyedTable._scan

    def record_scan(table: KeyedTable, paths):
        df = original_scan(table, paths)
        scanned_partitions.update(file.split("/")[-2] for file in df.inputFiles())
        return df

    monkeypatch.setattr(KeyedTable, "_scan", record_scan)
    view.update(feed_df.filter(small_batch_filter), 2)
    assert len(scanned_partitions) == 1
    assert_same_rows(view.read(), run_reference_query("stream_sessionize", awkward_dir))
    assert len(scanned_partitions) > 4


def test_key_lookup_skips_most_parquet_pages_of_large_table(spark, tmp_path, configure):
    table = KeyedTable(
        spark, str(tmp_path), "key string, n bigint", ["key"], bucket_expr("key", 2)
    )
    table.upsert(spark.range(10**6).selectExpr("concat('u_', id) AS key", "id AS n"), 1)
    table.upsert(spark.sql("SELECT 'u_0' AS key, -1L AS n"), 2)
    configure({"spark.sql.adaptive.enabled": "false"})
    result_df = table.read(
        only=spark.range(0, 10**6, 10**4).selectExpr("concat('u_', id) AS key")
    )
    assert sorted(row.n for row in result_df.collect()) == [
        -1,
        *range(10**4, 10**6, 10**4),
    ]
    leaves = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    assert (
        100
        <= sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 120_000
    )


def values(spark, *rows: tuple[str, int]):
    return spark.sql(f"SELECT * FROM VALUES {', '.join(map(repr, rows))} AS t(key, n)")


def test_upsert_replaces_rows_by_key_and_compacts_only_hot_partitions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key string, n int",
        ["key"],
        "key = 'quiet'",
        compact_after=2,
    )
    assert collect_sorted_rows(table.read()) == [] and table.last_version() is None
    table.upsert(values(spark, ("a", 1), ("a", 2), ("b", 3), ("quiet", 0)), 1)
    table.upsert(values(spark, ("a", 4)), 2)
    table.upsert(values(spark, ("c", 5)), 3)
    table.upsert(values(spark, ("b", 6), ("b", 7)), 10)

    for instance in (
        table,
        KeyedTable(
            spark, str(tmp_path), table.schema, table.key, bucket_expr("key", 5)
        ),
    ):
        assert collect_sorted_rows(instance.read()) == [
            ("a", 4),
            ("b", 6),
            ("b", 7),
            ("c", 5),
            ("quiet", 0),
        ]
        assert collect_sorted_rows(
            instance.read(before=10, only=spark.sql("SELECT 'b' AS key"))
        ) == [("b", 3)]
        assert collect_sorted_rows(instance.upsert(values(spark, ("z", 0)), 10)) == [
            ("b", 6),
            ("b", 7),
        ]
    partition_dirs = sorted(
        str(path.relative_to(tmp_path)).lstrip("0")
        for path in tmp_path.glob("*/part=*")
    )
    assert partition_dirs == [
        "1-changes/part=true",
        "10-changes/part=false",
        "9-whole/part=false",
    ]
    with pytest.raises(ValueError, match="past version 5"):
        table.upsert(values(spark, ("z", 0)), 5)


def test_upsert_is_not_visible_until_committed(spark, tmp_path, monkeypatch):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), "key string, n int", ["key"], bucket_expr("key", 2)
        )

    with monkeypatch.context() as commit_marker_patch:
        commit_marker_patch.setattr(keyed_table, "write_bytes", lambda *_: None)
        open_table().upsert(values(spark, ("a", 1)), 1)
    assert collect_sorted_rows(open_table().read()) == []
    open_table().upsert(values(spark, ("a", 1)), 1)
    assert collect_sorted_rows(open_table().read()) == [("a", 1)]
