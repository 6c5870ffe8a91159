"""Materialized views that are updated incrementally, one batch at a time.

Each class stores its tables under one directory. `update(batch_df, version)` reads only the affected partitions and
writes only the affected keys; versions must increase from 1. Every step of an update is idempotent for a given version,
so an update that was interrupted at any point can safely be retried.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.candidates.rules import by_history
from shortlist.catalogue.popularity import (
    DAILY_COUNT_ACTIONS,
    VACANCY_DAY_KEYS,
    compute_stats_upserts,
    count_daily_actions,
    compute_daily_stats,
)
from shortlist.features.affinity import AFFINITY_KEY, attribute_counts, with_attributes
from shortlist.features.replay import build_replay_examples
from shortlist.functions.sql import exprs
from shortlist.operators.joins import semi_join
from shortlist.sessions.interactions import PAIR, merge_states, pair_states
from shortlist.sessions.log import actions, session_log
from shortlist.sources.keyed_table import KeyedTable, bucket_expr
from shortlist.sources.storage import materialize
from shortlist.streaming.feed import ACCEPTED, EVENT, EventLedger, with_status
from shortlist.streaming.sessionize import bursts, changed_sessions

# The version that holds the initial backfill from the session tables.
_SEED_VERSION = 0

# Default partition count for a new table. A batch reads the state of every partition containing one of its keys,
# so a large table updated in small batches needs many more.
BUCKETS = 16


def _upsert_counts(
    table: KeyedTable, updates_df: DataFrame, count_cols: Sequence[str], version: int
) -> None:
    """Add the counts in `updates_df`, which has one row per key, to the stored counts and upsert the totals."""
    combined_df = table.read(
        before=version, only=updates_df.select(table.key)
    ).unionByName(updates_df)
    table.upsert(
        combined_df.groupBy(table.key).agg(
            *exprs(*(f"sum({name}) AS {name}" for name in count_cols))
        ),
        version,
    )


class CleanActions:
    """Deduplicated events: valid ones in `actions`, invalid ones in `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.actions = EventLedger(spark, f"{folder}/actions")
        self.quarantine = EventLedger(spark, f"{folder}/quarantine")

    def update(self, batch_df: DataFrame, version: int) -> None:
        self.actions.admit(with_status(batch_df).filter(ACCEPTED), version)
        self.quarantine.admit(with_status(batch_df).filter(f"NOT {ACCEPTED}"), version)

    def read(self) -> DataFrame:
        return (
            self.actions.read()
            .unionByName(self.quarantine.read())
            .select(*EVENT, "status")
        )


class _EventView:
    """Base class for views that apply each valid event exactly once."""

    schema: str
    key: Sequence[str]
    partition: str | None = None

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.seen = EventLedger(spark, f"{folder}/events")
        partition_expr = self.partition or bucket_expr(self.key[0], buckets)
        self.table = KeyedTable(
            spark, f"{folder}/table", self.schema, self.key, partition_expr
        )

    def update(self, batch_df: DataFrame, version: int) -> None:
        self._add(
            self.seen.admit(with_status(batch_df).filter(ACCEPTED), version), version
        )

    def _add(self, events: DataFrame, version: int) -> None:
        raise NotImplementedError

    def read(self) -> DataFrame:
        return self.table.read()


class Sessions(_EventView):
    """Sessions per user. A late event may extend one or merge two; superseded ones remain as zero-action tombstones."""

    schema = "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, n_actions bigint, n_applies bigint"
    key = ["user_id", "session_start"]

    def _add(self, events: DataFrame, version: int) -> None:
        existing_df = self.table.read(
            before=version, only=events.select("user_id").distinct()
        )
        self.table.upsert(
            changed_sessions(
                existing_df.filter("n_actions > 0"), bursts(events).drop("slot")
            ),
            version,
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("n_actions > 0")


class DailyCounts(_EventView):
    """Daily apply, view and like counts per vacancy, from rows that arrive at most 24 hours after their event time.

    Lateness is evaluated per row. A watermark would make the result depend on batch boundaries
    and let a single future-dated event cause all subsequent events to be dropped.
    """

    schema = "vacancy_id string, dt date, applies bigint, views bigint, likes bigint, n_actions bigint"
    key = VACANCY_DAY_KEYS
    partition = "unix_date(dt)"

    def update(self, batch_df: DataFrame, version: int) -> None:
        super().update(
            batch_df.filter("received_at - action_dt <= INTERVAL 24 HOURS"), version
        )

    def _add(self, events: DataFrame, version: int) -> None:
        counts_df = count_daily_actions(events).selectExpr(
            "*", f"{' + '.join(DAILY_COUNT_ACTIONS)} AS n_actions"
        )
        _upsert_counts(
            self.table, counts_df, [*DAILY_COUNT_ACTIONS, "n_actions"], version
        )


class Affinities(_EventView):
    """Action counts per user and vacancy attribute value."""

    schema = (
        "user_id string, attribute string, attribute_value string, n_actions bigint"
    )
    key = AFFINITY_KEY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        vacancies: DataFrame,
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        self.vacancies = vacancies

    def _add(self, events: DataFrame, version: int) -> None:
        pair_counts_df = events.groupBy(PAIR).agg(F.expr("count(*) AS n_actions"))
        _upsert_counts(
            self.table,
            attribute_counts(with_attributes(pair_counts_df, self.vacancies)),
            ["n_actions"],
            version,
        )


class DailyStats(_EventView):
    """Running totals per vacancy. A late action also updates all subsequent dates for its vacancy."""

    schema = (
        "vacancy_id string, dt date, vacancy_action_1 bigint, vacancy_action_2 bigint, vacancy_action_3 bigint, "
        "vacancy_actions bigint, vacancy_actions_last_day bigint, vacancy_actions_last_day_share double"
    )
    key = VACANCY_DAY_KEYS

    def seed(self, session_rows: DataFrame) -> None:
        if self.table.last_version() is None:
            self.table.upsert(
                compute_daily_stats(session_log(session_rows)), _SEED_VERSION
            )

    def _add(self, events: DataFrame, version: int) -> None:
        existing_df = self.table.read(
            before=version, only=events.select("vacancy_id").distinct()
        )
        self.table.upsert(
            compute_stats_upserts(existing_df, count_daily_actions(events)), version
        )


class HistoryRecommendations:
    """History baseline per user. All user-vacancy states are retained, so a dropped vacancy can re-enter the list.

    States are merged with min and max, which are unaffected by duplicate events, so no deduplication is needed.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        state_schema = (
            "user_id string, vacancy_id string, min_action_type int, last_action_dt timestamp_ntz, "
            "last_view_dt timestamp_ntz, last_like_dt timestamp_ntz"
        )
        predictions_schema = "user_id string, predictions array<string>"
        partition_expr = bucket_expr("user_id", buckets)
        self.states = KeyedTable(
            spark, f"{folder}/states", state_schema, PAIR, partition_expr
        )
        self.table = KeyedTable(
            spark, f"{folder}/table", predictions_schema, ["user_id"], partition_expr
        )

    def seed(self, session_rows: DataFrame) -> None:
        if self.table.last_version() is None:
            self.table.upsert(
                by_history(
                    self.states.upsert(
                        pair_states(actions(session_rows)), _SEED_VERSION
                    )
                ),
                _SEED_VERSION,
            )

    def update(self, batch_df: DataFrame, version: int) -> None:
        updates_df = materialize(pair_states(with_status(batch_df).filter(ACCEPTED)))
        existing_df = self.states.read(
            before=version, only=updates_df.select("user_id").distinct()
        )
        merged_df = materialize(merge_states(existing_df.unionByName(updates_df)))
        self.states.upsert(semi_join(merged_df, updates_df, PAIR), version)
        self.table.upsert(by_history(merged_df), version)

    def read(self) -> DataFrame:
        return self.table.read()


class ReplayExamples:
    """Replay examples for each user's latest five sessions. A batch contains all five for every updated user."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        schema = (
            "user_id string, session_id string, vacancy_id string, action_1 bigint, action_2 bigint, "
            "action_3 bigint, sessions_back_first int, sessions_back_last int, target int"
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/table",
            schema,
            ["user_id"],
            bucket_expr("user_id", buckets),
        )

    def update(self, batch_df: DataFrame, version: int) -> None:
        # Fully materialize the batch once, even if this version is already stored, because that commits its state.
        self.table.upsert(build_replay_examples(materialize(batch_df)), version)

    def read(self) -> DataFrame:
        return self.table.read()
