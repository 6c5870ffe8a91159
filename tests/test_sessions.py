from datetime import datetime

import pytest

from shortlist.candidates.jobs import history_baseline, last_two_submission
from shortlist.sessions import jobs
from tests.awkward import write_tables
from tests.compare import run_reference_query, collect_sorted_rows


def make_session(session_id: str, user_id: str, *actions: tuple[str, int, int]) -> dict:
    """Build a session row from (vacancy ID, action type, hour) tuples."""
    vacancy_ids, action_types, hours = map(list, zip(*actions))
    timestamps = [datetime(2023, 11, 1, hour) for hour in hours]
    array_columns = {
        "vacancy_id": vacancy_ids,
        "action_type": action_types,
        "action_dt": timestamps,
    }
    return {"session_id": session_id, "user_id": user_id, **array_columns}


def test_history_baseline_ranks_likes_first_and_applies_last(spark, tmp_path):
    actions = [
        ("v_1", 3, 1),
        ("v_1", 1, 9),
        ("v_9", 2, 5),
        ("v_10", 2, 5),
        ("v_2", 3, 2),
        ("v_3", 2, 8),
    ]
    data_dir = write_tables(
        {"train_sessions": [make_session("a", "u_1", *actions)]}, tmp_path
    )
    assert collect_sorted_rows(history_baseline(spark, data_dir)) == [
        ("u_1", ["v_2", "v_3", "v_10", "v_9", "v_1"])
    ]


def test_last_two_submission_deduplicates_by_first_occurrence_in_array_order(
    spark, tmp_path
):
    sessions = [
        make_session("a", "u_1", *((f"v_{n}", 2, 9 - n) for n in (1, 2, 3, 1))),
        make_session("b", "u_2", ("v_7", 2, 0)),
    ]
    result_df = last_two_submission(
        spark, write_tables({"test_sessions": sessions}, tmp_path)
    )
    assert collect_sorted_rows(result_df) == [
        ("u_1", "a", ["v_2", "v_3"]),
        ("u_2", "b", ["v_7"]),
    ]


def test_targets_require_multiple_sessions_and_apply_in_last_session(spark, tmp_path):
    single_session = make_session("a", "u_1", ("v_1", 1, 1))
    applied_earlier = [
        make_session("b", "u_2", ("v_1", 1, 1)),
        make_session("c", "u_2", ("v_1", 2, 2)),
    ]
    large_user_id = f"u_{7 * 2**61}"
    tied_sessions = [
        make_session("s_9", large_user_id, ("v_5", 1, 3), ("v_4", 1, 2)),
        make_session("s_10", large_user_id, ("v_1", 1, 3)),
    ]
    data_dir = write_tables(
        {
            "train_sessions": [
                single_session,
                single_session,
                *applied_earlier,
                *tied_sessions,
            ]
        },
        tmp_path,
    )
    targets_df = jobs.last_session_targets(spark, data_dir).drop("dt")
    assert collect_sorted_rows(targets_df) == [
        (large_user_id, "s_9", ["v_5", "v_4"], True)
    ]


@pytest.mark.parametrize(("newest", "codes"), [(False, [2, 3, 4]), (True, [4, 5, 6])])
def test_history_sequences_truncate_to_oldest_or_newest_actions(
    spark, tmp_path, newest, codes
):
    sessions = [
        make_session("b", "u_1", *((f"v_{n}", 2, 1) for n in (1, 2, 3, 4))),
        make_session("a", "u_1", ("v_5", 2, 2)),
    ]
    data_dir = write_tables(
        {"train_sessions": [*sessions, make_session("c", "u_2", ("v_0", 2, 1))]},
        tmp_path,
    )
    result_df = jobs.user_history_sequences(spark, data_dir, length=3, newest=newest)
    assert collect_sorted_rows(result_df.select("user_id", "vacancy_codes")) == [
        ("u_1", codes),
        ("u_2", [1]),
    ]


@pytest.mark.parametrize("job", [jobs.session_log_table, jobs.flat_action_table])
def test_rerun_is_idempotent_and_malformed_input_preserves_output(spark, tmp_path, job):
    valid_session = make_session("a", "u_1", ("v_1", 2, 1))
    output_dir = str(tmp_path / "out")
    data_dir = write_tables({"train_sessions": [valid_session]}, tmp_path / "good")
    assert collect_sorted_rows(
        job(spark, data_dir, out=output_dir)
    ) == collect_sorted_rows(job(spark, data_dir, out=output_dir))
    invalid_cases = [
        ({"action_type": [2, 2]}, "differ in length"),
        ({"user_id": "u_"}, "lacks its number"),
        ({"vacancy_id": ["v_1x"]}, "lacks its number"),
    ]
    for index, (overrides, message) in enumerate(invalid_cases):
        with pytest.raises(ValueError, match=message):
            job(
                spark,
                write_tables(
                    {"test_sessions": [valid_session | overrides]},
                    tmp_path / str(index),
                ),
                out=output_dir,
            )
    assert spark.read.parquet(output_dir).count() == 1


def test_flat_action_table_is_partitioned_by_date(spark, awkward_dir, tmp_path):
    dates = {
        row.action_date
        for row in jobs.flat_action_table(
            spark, awkward_dir, out=str(tmp_path)
        ).collect()
    }
    assert {partition_dir.name for partition_dir in tmp_path.glob("action_date=*")} == {
        f"action_date={date}" for date in dates
    }


def test_approx_percentiles_are_within_rank_error_tolerance(spark, board_dir):
    counts = run_reference_query("activity_counts", board_dir).to_pylist()
    estimates = jobs.activity_percentiles_approx(spark, board_dir).collect()
    assert len(estimates) == 9
    for row in estimates:
        sorted_counts = sorted(
            count["n"] for count in counts if count["unit"] == row.unit
        )
        assert (row.n_units, row.max_actions) == (len(sorted_counts), sorted_counts[-1])
        ranks = [rank for rank, n in enumerate(sorted_counts, 1) if n == row.n_actions]
        assert (
            min(abs(rank - len(sorted_counts) * row.percentile / 100) for rank in ranks)
            <= len(sorted_counts) / 1000 + 1
        )


def test_approx_distinct_counts_are_within_five_percent(spark, board_dir):
    exact_counts = {
        row["period"]: row
        for row in run_reference_query("log_cardinalities", board_dir).to_pylist()
    }
    estimates = jobs.log_cardinalities_approx(spark, board_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(exact_counts)
    for row in estimates:
        assert row.n_actions == exact_counts[row.period]["n_actions"]
        for column in ("n_users", "n_vacancies", "n_pairs"):
            assert row[column] == pytest.approx(
                exact_counts[row.period][column], rel=0.05, abs=2
            )
