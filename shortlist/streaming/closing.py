"""Finalize sessions and daily aggregates from the feed into an append-only log.

A row is on time if it was received within an hour before or after its event time. Since rows are processed in arrival
order, no later on-time row can be more than two hours behind the maximum event time so far. This defines the watermark.
Once it passes a session or daily window, Spark emits the window and evicts its state, including deduplication state.
"""

import json
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from shortlist.functions.sql import epoch_micros, exprs
from shortlist.sources.storage import exists, write_bytes
from shortlist.sources.tables import APPLY, LIKE, SCHEMAS, VIEW
from shortlist.streaming.feed import ACCEPTED, EVENT, with_status
from shortlist.streaming.sessionize import PAUSE_MINUTES, gathered_sessions

logger = logging.getLogger(__name__)

# Spark's watermark has millisecond precision, and a timestamp equal to it counts as both finalized and late. Event time
# is therefore scaled so that each microsecond becomes a millisecond, then offset by one microsecond. An event at the
# watermark is then still accepted, and any session it could extend stays open. This supports dates up to the year 2261.
_TIME_SCALE = 1000
_SCALED_EVENT_TIME_SQL = (
    f"timestamp_micros({_TIME_SCALE} * {epoch_micros('action_dt')} + 1) AS clock"
)

_COUNTED_ACTIONS = {"applies": APPLY, "views": VIEW, "likes": LIKE}


@dataclass(frozen=True)
class ClosingPolicy:
    """The allowed skew between event and arrival time (`timely_minutes`) and the session gap (`pause_minutes`)."""

    timely_minutes: int = 60
    pause_minutes: int = PAUSE_MINUTES


def _aggregate_daily_totals(events: DataFrame, day_expr: str) -> DataFrame:
    count_exprs = (
        f"count_if(action_type = {code}) AS {name}"
        for name, code in _COUNTED_ACTIONS.items()
    )
    agg_exprs = exprs(
        "min(action_dt) AS first_dt", "max(action_dt) AS last_dt", *count_exprs
    )
    return (
        events.groupBy("vacancy_id", F.expr(day_expr))
        .agg(*agg_exprs)
        .select("vacancy_id", "first_dt", "last_dt", *_COUNTED_ACTIONS)
    )


def closed_records(
    feed: DataFrame, policy: ClosingPolicy = ClosingPolicy()
) -> DataFrame:
    """Return finalized records from `feed`, each with a `kind` and its payload in the column named after that kind."""
    valid_df = with_status(feed).filter(ACCEPTED).drop("status")
    is_on_time = F.expr(
        f"abs(received_at - action_dt) <= INTERVAL {policy.timely_minutes} MINUTES"
    )
    watermark_delay, session_gap = (
        f"{_TIME_SCALE * minutes} minutes"
        for minutes in (2 * policy.timely_minutes, policy.pause_minutes)
    )

    def deduplicate_events(kind: str) -> DataFrame:
        # The kind column prevents shuffle reuse, which would leave the second branch without a watermark.
        on_time_df = valid_df.filter(is_on_time).selectExpr(
            *EVENT, _SCALED_EVENT_TIME_SQL, f"'{kind}' AS kind"
        )
        return on_time_df.withWatermark("clock", watermark_delay).dropDuplicates()

    daily_df = _aggregate_daily_totals(
        deduplicate_events("day"), f"window(clock, '{_TIME_SCALE} days')"
    )
    records_by_kind = {
        "session": gathered_sessions(
            deduplicate_events("session").groupBy(
                "user_id", F.session_window("clock", session_gap)
            )
        ),
        "day": daily_df.withColumn("dt", F.to_date("first_dt")),
        "untimely": valid_df.filter(~is_on_time),
    }
    tagged_dfs = (
        df.selectExpr(f"struct(*) AS {kind}", f"'{kind}' AS kind")
        for kind, df in records_by_kind.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


@dataclass(frozen=True)
class ClosedLog:
    """The finalized records in `folder`. Spark's file sink commits each batch atomically across all record kinds."""

    spark: SparkSession
    folder: str

    def writer(self, feed: DataFrame, policy: ClosingPolicy) -> DataStreamWriter:
        stream_writer = closed_records(feed, policy).writeStream.outputMode("append")
        return (
            stream_writer.format("parquet")
            .partitionBy("kind")
            .option("path", f"{self.folder}/records")
        )

    def _records(self, kind: str) -> DataFrame:
        schema = closed_records(
            self.spark.createDataFrame([], SCHEMAS["action_feed"])
        ).schema
        records_df = self.spark.read.schema(schema).parquet(f"{self.folder}/records")
        return records_df.filter(F.col("kind") == kind).select(f"{kind}.*")

    def sessions(self) -> DataFrame:
        """Return the finalized sessions in the format of `sessionize.nested_sessions`."""
        return self._records("session")

    def days(self) -> DataFrame:
        """Return apply, view and like counts per vacancy and finalized date `dt`."""
        return self._records("day")

    def quarantine(self) -> DataFrame:
        """Return the valid rows that arrived too early or too late, unmodified."""
        return self._records("untimely")

    def summary(self) -> DataFrame:
        """Return time ranges and counts for finalized sessions and days, and for the quarantine by vacancy and date."""
        count_exprs = (
            f"bigint(size(filter(action_type, own -> own = {code})))"
            for code in _COUNTED_ACTIONS.values()
        )
        sessions_df = self.sessions().selectExpr(
            "'session'", "user_id", "session_start", "session_end", *count_exprs
        )
        daily_df = self.days().selectExpr(
            "'day' AS kind",
            "vacancy_id AS id",
            "first_dt",
            "last_dt",
            *_COUNTED_ACTIONS,
        )
        quarantine_df = _aggregate_daily_totals(
            self.quarantine(), "date(action_dt)"
        ).selectExpr("'untimely'", "*")
        return daily_df.union(sessions_df).union(quarantine_df)

    def note_progress(self, progress_updates: Iterable[StreamingQueryProgress]) -> None:
        """Record each batch's state size and the number of on-time rows dropped by the watermark."""
        for progress in progress_updates:
            path, operators = (
                f"{self.folder}/batches/{progress.batchId}.json",
                progress.stateOperators,
            )
            if "addBatch" in progress.durationMs and not exists(self.spark, path):
                n_late = max(op.numRowsDroppedByWatermark for op in operators)
                metrics = {
                    "batch": progress.batchId,
                    "n_late": n_late,
                    "n_open": sum(op.numRowsTotal for op in operators),
                }
                write_bytes(self.spark, path, json.dumps(metrics).encode())
                if n_late:
                    logger.warning(
                        "%d rows of batch %d were out of arrival order, and dropped",
                        n_late,
                        progress.batchId,
                    )

    def batches(self) -> DataFrame:
        """Return metrics per `batch`: dropped rows (`n_late`) and events, sessions and days in state (`n_open`)."""
        return self.spark.read.schema(
            "batch bigint, n_late bigint, n_open bigint"
        ).json(f"{self.folder}/batches")
