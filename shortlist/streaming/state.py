"""Track each user's latest sessions as keyed state in Spark's state store.

A batch reads and writes state only for the users it contains, regardless of the total user count. Spark commits that
state together with the stream's progress, so a restart neither loses nor duplicates a session.
"""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shortlist.features.replay import REPLAYED_SESSIONS
from shortlist.functions.sql import epoch_micros

_STATE_STORE_SETTINGS = {
    # RocksDB keeps state on disk and off-heap. With changelog checkpointing, a batch uploads only its changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows within each partition before the shuffle to reduce skew from crawlers.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_SESSION_COLUMNS = ["ended", "session_id", "actions"]
_STATE_SCHEMA = "ends array<bigint>, session_ids array<string>, actions array<string>"
_ACTIONS_SCHEMA = "vacancy_id array<string>, action_type array<int>"


def state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the config for starting a stateful query. Values set on the Spark session override the defaults."""
    return {
        key: spark.conf.get(key, None) or default
        for key, default in _STATE_STORE_SETTINGS.items()
    }


def _prefilter_latest_sessions(
    chunks: Iterator[pd.DataFrame], keep: int
) -> Iterator[pd.DataFrame]:
    """Yield each user's latest `keep` sessions per chunk. Older ones can't qualify, so this limits crawler skew."""
    for chunk in chunks:
        yield chunk.drop_duplicates("session_id").sort_values(
            ["ended", "session_id"]
        ).groupby("user_id").tail(keep)


def _update_session_state(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState, keep: int
) -> Iterator[pd.DataFrame]:
    latest_sessions = previous_sessions = list(zip(*state.get)) if state.exists else []
    for chunk in chunks:
        latest_sessions = sorted(
            {
                *latest_sessions,
                *zip(*(chunk[column].tolist() for column in _SESSION_COLUMNS)),
            }
        )[-keep:]
    if latest_sessions != previous_sessions:
        _, session_ids, actions = new_state = tuple(map(list, zip(*latest_sessions)))
        state.update(new_state)
        ranks = range(len(latest_sessions), 0, -1)
        yield pd.DataFrame(
            {
                "user_id": key[0],
                "session_id": session_ids,
                "rank": ranks,
                "actions": actions,
            }
        )


def track_latest_sessions(
    sessions: DataFrame, keep: int = REPLAYED_SESSIONS
) -> DataFrame:
    """Emit a user's latest `keep` sessions from the stream whenever they change, with `rank` 1 for the most recent.

    Late sessions are ranked by their end time. An evicted session can never re-enter the state, so no watermark is
    needed to handle duplicates or old sessions.
    """
    end_time_expr = epoch_micros("array_max(action_dt)")
    actions_expr = "to_json(struct(vacancy_id, action_type))"
    serialized_df = sessions.selectExpr(
        "user_id",
        f"{end_time_expr} AS ended",
        "session_id",
        f"{actions_expr} AS actions",
    )
    by_user = serialized_df.mapInPandas(
        partial(_prefilter_latest_sessions, keep=keep), serialized_df.schema
    ).groupBy("user_id")
    updates_df = by_user.applyInPandasWithState(
        partial(_update_session_state, keep=keep),
        outputStructType="user_id string, session_id string, rank int, actions string",
        stateStructType=_STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return updates_df.selectExpr(
        "user_id",
        "session_id",
        "rank",
        f"inline(array(from_json(actions, '{_ACTIONS_SCHEMA}')))",
    )
