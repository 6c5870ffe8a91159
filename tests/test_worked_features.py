"""Test features on a small job board dataset against hand-calculated expected values."""

import math
from datetime import date, datetime, timedelta

import pytest

from shortlist.candidates.jobs import (
    history_plus_retrieval,
    hybrid_rule_ranker,
    training_candidates,
)
from shortlist.catalogue.jobs import (
    stale_vacancies,
    vacancy_features,
    vacancy_stats_as_of,
)
from shortlist.evaluation.jobs import retrieval_ndcg
from shortlist.features.jobs import (
    lagged_history_features,
    session_attribute_profile,
    session_replay_dataset,
)
from shortlist.sessions.jobs import session_log_table
from shortlist.sources.tables import APPLY, LIKE, VIEW
from shortlist.streaming.jobs import sessionize_feed
from tests.awkward import write_tables
from tests.compare import collect_sorted_rows


def make_session(
    session_id: str, user_id: str, day: int, *actions: tuple[int, int]
) -> dict:
    """Build a session row for the given day in November from (vacancy number, action type) pairs, one hour apart."""
    return {
        "session_id": session_id,
        "user_id": user_id,
        "vacancy_id": [f"v_{vacancy_number}" for vacancy_number, _ in actions],
        "action_type": [action_type for _, action_type in actions],
        "action_dt": [datetime(2023, 11, day, hour) for hour in range(len(actions))],
    }


def make_vacancy(vacancy_number: int, *values) -> dict:
    columns = "name company_id area_id employment work_schedule work_experience compensation_from compensation_to"
    return {"vacancy_id": f"v_{vacancy_number}", **dict(zip(columns.split(), values))}


def retrieved(retriever: str, phase: str, distances: dict[str, float]) -> dict:
    array_columns = {
        "vacancy_id": list(distances),
        "distance": list(distances.values()),
    }
    return {"user_id": "u_7", "retriever": retriever, "phase": phase, **array_columns}


@pytest.fixture(scope="module")
def board(tmp_path_factory) -> str:
    """Write the sample dataset: u_7 is the test user, v_9 is not in the catalogue, and v_4 has no interactions."""
    first_session = make_session("a", "u_7", 10, (1, VIEW), (1, VIEW), (2, LIKE))
    other_sessions = [
        make_session("b", "u_7", 15, (2, VIEW), (9, VIEW), (3, VIEW)),
        make_session("c", "u_7", 20, (1, LIKE), (1, APPLY)),
        make_session("x", "u_8", 20, (1, VIEW)),
        make_session("y", "u_8", 22, (2, VIEW)),
    ]
    tables = {
        "train_sessions": [first_session, first_session, *other_sessions],
        "test_sessions": [other_sessions[1]],
        "vacancies": [
            make_vacancy(
                1, "cook", "c_1", "a_1", "full", "shift", "noExperience", 100, None
            ),
            make_vacancy(2, "cook", "c_2", "a_2", "full", None, "moreThan6", 300, 500),
            make_vacancy(3, "Cook", "c_1", "a_2", "part", None, "moreThan6", None, 400),
            make_vacancy(4, "baker", "c_2", "a_1", "full", "shift", None, 1, 2),
        ],
        "retrieved_lists": [
            retrieved(
                "tower",
                "application",
                {"v_8": 0.125, "v_4": 0.25, "v_1": 0.5, "v_2": 0.75},
            ),
            retrieved("factor", "application", {"v_3": 0.375}),
            retrieved("factor", "training", {"v_4": 1.5}),
        ],
    }
    return write_tables(tables, tmp_path_factory.mktemp("worked"))


def collect_columns(df) -> dict[str, list]:
    return df.drop("user_id", "dt").toArrow().sort_by("vacancy_id").to_pydict()


def test_training_candidates_combine_prior_actions_and_training_retrieval_lists(
    spark, board
):
    expected_views = [
        ("views", pos, f"v_{n}", None) for pos, n in enumerate([3, 9, 2, 1, 1])
    ]
    candidates_df = training_candidates(spark, board)
    assert collect_sorted_rows(
        candidates_df.filter("user_id = 'u_7'").drop("user_id")
    ) == [
        ("factor", 0, "v_4", 1.5),
        ("likes", 0, "v_2", None),
        *expected_views,
    ]
    assert collect_sorted_rows(
        candidates_df.filter("user_id = 'u_8'").select("pos", "vacancy_id")
    ) == [(0, "v_2"), (1, "v_1")]


def test_history_plus_retrieval_blends_likes_views_and_tower_candidates_excluding_applies(
    spark, board
):
    assert collect_sorted_rows(history_plus_retrieval(spark, board)) == [
        ("u_7", ["v_2", "v_3", "v_9", "v_8", "v_4"])
    ]


def test_lagged_features_count_only_prior_sessions(spark, board):
    assert collect_sorted_rows(
        lagged_history_features(spark, board).drop("user_id")
    ) == [
        ("b", "v_1", 1, 1, 0, 2, 0),
        ("b", "v_2", 1, 1, 0, 0, 1),
        ("c", "v_1", 1, 2, 0, 2, 0),
        ("c", "v_2", 1, 1, 0, 1, 1),
        ("c", "v_3", 2, 1, 0, 1, 0),
        ("c", "v_9", 2, 1, 0, 1, 0),
        ("y", "v_1", 1, 1, 0, 1, 0),
    ]


def test_attribute_profile_has_modes_and_compensation_range_of_prior_actions(
    spark, board
):
    assert collect_sorted_rows(
        session_attribute_profile(spark, board).drop("user_id")
    ) == [
        (
            "b",
            "a_1",
            None,
            "full",
            "shift",
            "noExperience",
            "cook",
            "c_1",
            None,
            100,
            300,
            500,
            500,
        ),
        (
            "c",
            "a_2",
            None,
            "full",
            "shift",
            "moreThan6",
            "cook",
            "c_1",
            None,
            100,
            300,
            400,
            500,
        ),
        (
            "y",
            "a_1",
            None,
            "full",
            "shift",
            "noExperience",
            "cook",
            "c_1",
            None,
            100,
            100,
            None,
            None,
        ),
    ]


def test_hybrid_rule_ranker_orders_views_then_retrieved_vacancies_then_applies(
    spark, tmp_path
):
    tables = {
        "train_sessions": [
            make_session("a", "u_7", 10, (1, LIKE), (2, LIKE), (2, VIEW), (3, APPLY))
        ],
        "test_sessions": [make_session("b", "u_7", 11, (4, VIEW), (3, LIKE))],
        "retrieved_lists": [
            retrieved(
                "factor",
                "application",
                {"v_3": 0.25, "v_9": 0.5, "v_10": 0.5, "v_0": 0.75},
            )
        ],
    }
    expected_ranking = ["v_1", "v_4", "v_2", "v_10", "v_9", "v_0", "v_3"]
    assert collect_sorted_rows(
        hybrid_rule_ranker(spark, write_tables(tables, tmp_path))
    ) == [("u_7", expected_ranking)]


def test_replay_dataset_takes_features_from_prior_sessions_and_labels_from_current_session(
    spark, board
):
    assert collect_sorted_rows(
        session_replay_dataset(spark, board).drop("user_id", "in_sample")
    ) == [
        ("b", "v_1", 0, 2, 0, 1, 1, 0),
        ("b", "v_2", 0, 0, 1, 1, 1, 0),
        ("c", "v_1", 0, 2, 0, 2, 2, 1),
        ("c", "v_2", 0, 1, 1, 2, 1, 0),
        ("c", "v_3", 0, 1, 0, 1, 1, 0),
        ("c", "v_9", 0, 1, 0, 1, 1, 0),
        ("y", "v_1", 0, 1, 0, 1, 1, 0),
    ]


def test_vacancy_features_encode_ids_categories_and_titles_with_over_ten_occurrences(
    spark, tmp_path
):
    minimal_vacancies = [
        make_vacancy(n, "cook" if n < 11 else "Cook", "c_0", "a_5") for n in range(21)
    ]
    detailed_vacancy = make_vacancy(
        30, "12", "c_8", "a_0", "part", "FullDay", "noExperience"
    )
    tables = {
        "vacancies": [
            *minimal_vacancies,
            detailed_vacancy | {"region_id": "ar_0", "currency_code": "USD"},
        ]
    }
    codes = {
        row[0]: row[1:]
        for row in vacancy_features(spark, write_tables(tables, tmp_path)).collect()
    }
    assert codes["v_10"] == (11, 1, 6, 1, 4, 1, 1, 10, True, 2)
    assert codes["v_11"] == (12, 1, 6, 1, 4, 1, 1, 10, False, 1)
    assert codes["v_30"] == (31, 9, 1, 2, None, 5, 4, 3, False, 1)


def test_vacancy_is_stale_with_over_95_actions_and_none_on_last_day(spark, tmp_path):
    large_session = make_session("a", "u_7", 10, (1, VIEW), (2, VIEW), (3, VIEW))
    large_session |= {
        column: large_session[column] * 95
        for column in ("vacancy_id", "action_type", "action_dt")
    }
    later_sessions = [
        make_session("b", "u_8", 11, (2, APPLY)),
        make_session("c", "u_8", 12, (3, VIEW)),
    ]
    data_dir = write_tables(
        {
            "train_sessions": [large_session, large_session],
            "test_sessions": later_sessions,
        },
        tmp_path,
    )
    assert collect_sorted_rows(stale_vacancies(spark, data_dir)) == [
        ("v_2", 96, date(2023, 11, 11))
    ]


def test_retrieval_ndcg_normalizes_by_ideal_dcg(spark, tmp_path):
    sessions = [
        make_session("a", "u_7", 10, (1, VIEW)),
        make_session("b", "u_7", 11, (2, APPLY), (2, APPLY), (3, APPLY)),
    ]
    retrieved_lists = [
        retrieved("tower", "training", {"v_1": 0.25, "v_5": 0.5, "v_3": 0.75})
    ]
    result_df = retrieval_ndcg(
        spark,
        write_tables(
            {"train_sessions": sessions, "retrieved_lists": retrieved_lists}, tmp_path
        ),
    )
    expected_ndcg = pytest.approx(0.5 / (1 + 1 / math.log2(3)))
    assert collect_sorted_rows(result_df) == [
        ("u_7", "factor", 2, 0, 0),
        ("u_7", "tower", 2, 1, expected_ndcg),
    ]


def test_session_spans_midnight_and_gap_of_exactly_30_minutes(spark, tmp_path):
    timestamps = [
        datetime(2023, 11, 22, 23, 45) + timedelta(minutes=minutes)
        for minutes in (0, 30, 45, 60.001)
    ]
    columns = (
        "event_id",
        "user_id",
        "vacancy_id",
        "action_type",
        "action_dt",
        "received_at",
    )
    rows = [
        (1, "u_7", "v_1", VIEW, timestamps[0], received_at)
        for received_at in timestamps[:2]
    ]
    rows += [
        (event_id, "u_7", f"v_{event_id}", action_type, ts, ts)
        for event_id, action_type, ts in zip(
            (2, 3, 4), (APPLY, 0, LIKE), timestamps[1:]
        )
    ]
    sessions_df = sessionize_feed(
        spark,
        write_tables(
            {"action_feed": [dict(zip(columns, row)) for row in rows]}, tmp_path
        ),
    )
    assert collect_sorted_rows(sessions_df.drop("session_id", "user_id")) == [
        (timestamps[0], timestamps[1], ["v_1", "v_2"], [VIEW, APPLY], timestamps[:2]),
        (timestamps[3], timestamps[3], ["v_4"], [LIKE], timestamps[3:]),
    ]


def test_materialized_log_is_read_instead_of_session_tables(spark, board, tmp_path):
    session_log_table(spark, board, out=str(tmp_path / "session_log.parquet"))
    log_stats_df = vacancy_stats_as_of(spark, str(tmp_path))
    assert collect_sorted_rows(log_stats_df) == collect_sorted_rows(
        vacancy_stats_as_of(spark, board)
    )
    assert (
        "SortAggregate"
        not in log_stats_df._jdf.queryExecution().executedPlan().toString()
    )


def test_stale_materialized_log_is_rejected_after_session_tables_change(
    spark, tmp_path
):
    data_dir = write_tables(
        {"train_sessions": [make_session("a", "u_7", 10, (1, VIEW))]}, tmp_path
    )
    session_log_table(spark, data_dir, out=f"{data_dir}/session_log.parquet")
    assert vacancy_stats_as_of(spark, data_dir).count() == 1
    write_tables(
        {"train_sessions": [make_session("b", "u_8", 11, (1, VIEW), (2, VIEW))]},
        tmp_path,
    )
    with pytest.raises(ValueError, match="out of date"):
        vacancy_stats_as_of(spark, data_dir)
