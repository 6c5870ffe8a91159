"""Tests for stateful streaming jobs backed by Spark's state store."""

import os
import random
from datetime import datetime, timedelta

import pytest

from shortlist.sources.keyed_table import KeyedTable
from shortlist.streaming import jobs
from shortlist.streaming.closing import ClosedLog
from tests.awkward import write_table, write_tables
from tests.compare import assert_same_rows, run_reference_query, collect_sorted_rows

START = datetime(2023, 11, 4)
HOUR = timedelta(hours=1)
PAUSE = timedelta(minutes=30)
TICK = timedelta(microseconds=1)


def write_stream_file(
    data_dir, table_name: str, file_index: int, rows: list[dict]
) -> None:
    """Write a stream input file whose modification time increases with `file_index`."""
    path = data_dir / f"{table_name}.parquet" / f"{file_index}.parquet"
    write_table(rows, table_name, path)
    os.utime(path, (START.timestamp() + file_index,) * 2)


def make_event(
    user: int,
    event_time: datetime,
    delay: timedelta = timedelta(),
    vacancy: int = 1,
    action_type: int = 2,
) -> dict:
    ids = {
        "event_id": hash((user, event_time - START)),
        "user_id": f"u_{user}",
        "vacancy_id": f"v_{vacancy}",
    }
    return ids | {
        "action_type": action_type,
        "action_dt": event_time,
        "received_at": event_time + delay,
    }


def make_skewed_feed() -> list[dict]:
    """Generate four days of events in arrival order, about a third from one user, with duplicate, early, late and invalid rows."""
    rng = random.Random(0)
    delays = [
        timedelta(),
        timedelta(minutes=7),
        HOUR,
        -HOUR,
        HOUR + TICK,
        -HOUR - TICK,
        30 * HOUR,
    ]
    timestamps = [
        START + rng.randrange(4 * 48) * PAUSE + rng.randrange(2) * TICK
        for _ in range(900)
    ]
    rows = [
        make_event(
            max(0, rng.randrange(-4, 9)),
            ts,
            rng.choice(delays),
            *rng.choices(range(4), k=2),
        )
        for ts in timestamps
    ]
    duplicates = [
        row | {"received_at": row["received_at"] + rng.choice([0, 1, 5]) * PAUSE}
        for row in rows[::5]
    ]
    return sorted(
        [*rows, *duplicates, rows[0] | {"user_id": None}],
        key=lambda row: row["received_at"],
    )


def test_incremental_log_closing_matches_batch_after_restart_without_rewriting_files(
    spark, tmp_path
):
    feed = make_skewed_feed()
    output_dir = tmp_path / "out"
    batches = [feed[start : start + 220] for start in range(0, len(feed), 220)]
    options = {"out": str(output_dir), "pace": jobs.StreamSettings(files_per_batch=1)}
    for file_index, batch in enumerate(batches[:3]):
        write_stream_file(tmp_path, "action_feed", file_index, batch)
    assert (
        jobs.stream_log_closing(spark, str(tmp_path), **options)
        .filter("kind = 'day'")
        .count()
        > 0
    )
    published_mtimes = {
        file: file.stat().st_mtime_ns
        for file in (output_dir / "records").rglob("*.parquet")
    }
    # Simulate a crash after the last batch was published but before it was committed to the checkpoint.
    last_commit = max((output_dir / "checkpoint" / "commits").glob("[0-9]"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()

    for file_index, batch in enumerate(batches[3:], 3):
        write_stream_file(tmp_path, "action_feed", file_index, batch)
    result_df = jobs.stream_log_closing(spark, str(tmp_path), **options)

    assert_same_rows(
        result_df,
        run_reference_query(
            "stream_log_closing", write_tables({"action_feed": feed}, tmp_path / "all")
        ),
    )
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in published_mtimes.items()
    )
    log = ClosedLog(spark, str(output_dir))
    on_time_events = [
        row for row in feed if abs(row["received_at"] - row["action_dt"]) <= HOUR
    ]
    batch_sessions_df = jobs.sessionize_feed(
        spark, write_tables({"action_feed": on_time_events}, tmp_path / "timely")
    )
    assert (
        log.sessions().exceptAll(batch_sessions_df).isEmpty()
        and log.sessions().count() > 0.95 * batch_sessions_df.count()
    )
    n_late, n_open = log.batches().selectExpr("sum(n_late)", "max(n_open)").first()
    assert n_late == 0 and n_open < len(on_time_events)


def test_session_at_exact_cutoff_stays_open_and_late_events_are_counted(
    spark, tmp_path
):
    cutoff = START + 24 * HOUR
    output_dir = str(tmp_path / "out")

    def process_batch(file_index: int, *rows: dict) -> list[tuple]:
        write_stream_file(tmp_path, "action_feed", file_index, list(rows))
        return collect_sorted_rows(
            jobs.stream_log_closing(spark, str(tmp_path), out=output_dir).select(
                "kind", "id", "views"
            )
        )

    first_batch = (
        make_event(1, cutoff - PAUSE - TICK),
        make_event(2, cutoff - PAUSE),
        make_event(3, cutoff + 2 * HOUR, -HOUR),
    )
    assert process_batch(0, *first_batch) == [("day", "v_1", 2), ("session", "u_1", 1)]
    second_batch = (
        make_event(2, cutoff, HOUR),
        make_event(4, START),
        make_event(3, cutoff + 2 * HOUR + PAUSE + TICK),
    )
    assert process_batch(1, *second_batch) == [
        ("day", "v_1", 2),
        ("session", "u_1", 1),
        ("session", "u_2", 2),
    ]
    assert (
        ClosedLog(spark, output_dir).batches().selectExpr("sum(n_late)").first()[0] == 1
    )


def test_log_closing_handles_edge_case_and_empty_feeds(spark, awkward_dir, empty_dir):
    for data_dir in (awkward_dir, empty_dir):
        assert_same_rows(
            jobs.stream_log_closing(spark, data_dir),
            run_reference_query("stream_log_closing", data_dir),
        )


def test_session_replay_accesses_only_affected_user_state_after_restart(
    spark, tmp_path, monkeypatch
):
    def make_session(user: int, day: int) -> dict:
        array_columns = {
            "vacancy_id": [f"v_{day % 3}"],
            "action_type": [1 + day % 2],
            "action_dt": [START + day * 24 * HOUR],
        }
        return {"session_id": f"{user}-{day}", "user_id": f"u_{user}", **array_columns}

    initial_sessions = [
        make_session(user, day) for user in range(1000) for day in (1, 2, 4, 5, 6, 7)
    ]
    new_sessions = [make_session(user, 3) for user in range(100)] + [
        make_session(500, 0),
        make_session(501, 7),
    ]
    output_dir = str(tmp_path / "out")
    original_run = jobs._run
    progress = []
    write_stream_file(tmp_path, "train_sessions", 0, initial_sessions)
    jobs.stream_session_replay(spark, str(tmp_path), out=output_dir)

    write_stream_file(tmp_path, "train_sessions", 1, new_sessions)
    with monkeypatch.context() as patch:
        patch.setattr(
            jobs,
            "_run",
            lambda *args: original_run(*args, progress.extend) or patch.undo(),
        )
        patch.setattr(
            KeyedTable,
            "read",
            lambda *_, **__: pytest.fail("a batch read a stored table"),
        )
        result_df = jobs.stream_session_replay(spark, str(tmp_path), out=output_dir)

    (state_operator,) = progress[-1].stateOperators
    assert (state_operator.numRowsUpdated, state_operator.numRowsTotal) == (
        100,
        1000,
    ) and state_operator.customMetrics["rocksdbGetCount"] < 250
    full_data_dir = write_tables(
        {"train_sessions": initial_sessions + new_sessions}, tmp_path / "all"
    )
    assert_same_rows(
        result_df, run_reference_query("stream_session_replay", full_data_dir)
    )
