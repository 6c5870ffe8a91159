"""Jobs that process the action feed.

A streaming job processes the files that have arrived since its last run with the same `out` and returns the stored
result. It can be stopped and restarted at any point.
"""

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shortlist.sources.storage import (
    new_folder_path,
    session_settings,
    temporary_tables,
)
from shortlist.sources.tables import Tables
from shortlist.streaming import sessionize, views
from shortlist.streaming.closing import ClosedLog, ClosingPolicy
from shortlist.streaming.deliveries import iter_daily_batches
from shortlist.streaming.feed import accepted_events
from shortlist.streaming.state import track_latest_sessions, state_settings

_PROGRESS_INTERVAL_SECONDS = 10


@dataclass(frozen=True)
class StreamSettings:
    """`files_per_batch` limits the micro-batch size. With `every_seconds`, the job polls for files until stopped.

    A new table is created with `buckets` partitions. A batch reads and compacts only the partitions it affects.
    """

    files_per_batch: int | None = None
    every_seconds: int | None = None
    buckets: int = views.BUCKETS


def _run(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    pace: StreamSettings,
    report: Callable[[list], None] | None = None,
) -> None:
    """Run a streaming query until it terminates, periodically passing its recent progress to `report`."""
    trigger = (
        {"processingTime": f"{pace.every_seconds} seconds"}
        if pace.every_seconds
        else {"availableNow": True}
    )
    with session_settings(spark, state_settings(spark)):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )
    try:
        while not query.awaitTermination(_PROGRESS_INTERVAL_SECONDS):
            if report:
                report(query.recentProgress)
    finally:
        query.stop()
        if report:
            report(query.recentProgress)


def _foreach_batch_writer(
    stream: DataFrame, update: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    return stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: temporary_tables()(update)(batch_df, batch_id + 1)
    )


def _run_table_stream(
    tables: Tables,
    table: str,
    update: Callable[[DataFrame, int], None],
    folder: str,
    pace: StreamSettings,
) -> None:
    _run(
        tables.spark,
        _foreach_batch_writer(tables.stream(table, pace.files_per_batch), update),
        folder,
        pace,
    )


def sessionize_feed(
    spark: SparkSession, data_dir: str, *, pause_minutes: int = sessionize.PAUSE_MINUTES
) -> DataFrame:
    """Sessionize the full action feed into the nested session log format."""
    return sessionize.nested_sessions(
        accepted_events(Tables(spark, data_dir).read("action_feed")), pause_minutes
    )


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Stream the feed into a deduplicated, date-partitioned action table and quarantine invalid events."""
    out = out or new_folder_path(spark, "clean-actions")
    view = views.CleanActions(spark, out)
    _run_table_stream(Tables(spark, data_dir), "action_feed", view.update, out, pace)
    return view.read()


def stream_sessionize(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Incrementally update each user's sessions from the feed, including late-arriving actions."""
    out = out or new_folder_path(spark, "sessions")
    view = views.Sessions(spark, out, pace.buckets)
    _run_table_stream(Tables(spark, data_dir), "action_feed", view.update, out, pace)
    return view.read()


def stream_vacancy_daily_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Count each vacancy's applies, views and likes per day from the feed, accepting actions up to a day late."""
    out = out or new_folder_path(spark, "daily-counts")
    view = views.DailyCounts(spark, out)
    _run_table_stream(Tables(spark, data_dir), "action_feed", view.update, out, pace)
    return view.read()


def stream_attribute_affinity(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Enrich incoming actions with the catalogue and update each user's action counts by vacancy attribute."""
    tables = Tables(spark, data_dir)
    out = out or new_folder_path(spark, "affinities")
    view = views.Affinities(spark, out, tables.read("vacancies"), pace.buckets)
    _run_table_stream(tables, "action_feed", view.update, out, pace)
    return view.read()


def stream_history_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Backfill each user's history-based recommendations from the session tables, then update them from the feed."""
    tables = Tables(spark, data_dir)
    out = out or new_folder_path(spark, "history-recommendations")
    view = views.HistoryRecommendations(spark, out, pace.buckets)
    view.seed(tables.session_rows())
    _run_table_stream(tables, "action_feed", view.update, out, pace)
    return view.read()


def stream_session_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Update the replay examples for each user's latest five sessions as training sessions arrive."""
    out = out or new_folder_path(spark, "replay-examples")
    view = views.ReplayExamples(spark, out, pace.buckets)
    updates_df = track_latest_sessions(
        Tables(spark, data_dir).stream("train_sessions", pace.files_per_batch)
    )
    _run(spark, _foreach_batch_writer(updates_df, view.update), out, pace)
    return view.read()


def stream_log_closing(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    pace: StreamSettings = StreamSettings(),
    closing: ClosingPolicy = ClosingPolicy(),
) -> DataFrame:
    """Emit each finalized session and daily aggregate once, and quarantine rows that arrived too early or too late.

    Files must arrive in `received_at` order. Returns a summary; use `ClosedLog` to read the full records.
    """
    log = ClosedLog(spark, out or new_folder_path(spark, "closed-log"))
    feed = Tables(spark, data_dir).stream("action_feed", pace.files_per_batch)
    _run(spark, log.writer(feed, closing), log.folder, pace, log.note_progress)
    return log.summary()


def daily_stats_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    through: datetime.date = datetime.date.max,
    buckets: int = views.BUCKETS,
) -> DataFrame:
    """Merge the feed into the stored daily vacancy statistics, one batch per arrival date up to `through`.

    Each run processes all unmerged rows, including the rest of a partial day and late files for earlier dates.
    """
    tables = Tables(spark, data_dir)
    out = out or new_folder_path(spark, "daily-stats")
    view = views.DailyStats(spark, out, buckets)
    view.seed(tables.session_rows())
    for batch_df in iter_daily_batches(
        tables.read("action_feed"), f"{out}/merged", through
    ):
        view.update(batch_df, view.table.last_version() + 1)
    return view.read()
