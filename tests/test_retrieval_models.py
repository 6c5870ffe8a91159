from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shortlist.evaluation.jobs import training_curves
from shortlist.retrieval import jobs
from shortlist.sessions.jobs import retrieval_train_dataset
from tests.awkward import generate_edge_case_tables, write_tables
from tests.compare import run_reference_query, vectors_by_key


def pairwise_accuracy(
    vectors: dict[str, np.ndarray], pairs: list[tuple[str, str]]
) -> float:
    """Return how often a user's positive vacancy outscores a sampled negative (a vacancy not paired with that user)."""
    vacancies = [id for id in vectors if id.startswith("v_")]
    positive_pairs = set(pairs)
    samples = zip(
        pairs * 20, np.random.default_rng(0).choice(vacancies, 20 * len(pairs))
    )
    triplets = [
        (user, positive, negative)
        for (user, positive), negative in samples
        if (user, negative) not in positive_pairs
    ]
    return np.mean(
        [
            vectors[user] @ vectors[positive] > vectors[user] @ vectors[negative]
            for user, positive, negative in triplets
        ]
    )


def to_pairs(table: pa.Table) -> list[tuple[str, str]]:
    return list(zip(table["user_id"].to_pylist(), table["vacancy_id"].to_pylist()))


def make_skewed_pairs(spark, n_users: int):
    """Generate four random vacancies per user, plus one crawler user that accounts for a third of all pairs."""
    user_expr = f"if(id < {4 * n_users}, id DIV 4, -1)"
    vacancy_expr = f"pmod(xxhash64(id), {8 * n_users})"
    pairs_df = spark.range(6 * n_users).selectExpr(
        f"'u_' || {user_expr} AS user_id", f"'v_' || {vacancy_expr} AS vacancy_id"
    )
    return (
        pairs_df.groupBy(pairs_df.columns)
        .count()
        .withColumnRenamed("count", "n_actions")
    )


def test_holdout_factors_retrieve_targets(spark, board_dir):
    targets = {
        row["user_id"]: row["targets"][0]
        for row in run_reference_query("last_session_targets", board_dir).to_pylist()
    }
    train_log = run_reference_query("training_log", board_dir)
    results = jobs.factor_retrieval_holdout(spark, board_dir).collect()
    assert sorted(row.user_id for row in results) == sorted(
        set(train_log["user_id"].to_pylist())
    )
    assert {row.user_id for row in results if row.is_target} == set(targets)
    train_vacancy_ids = set(
        train_log["vacancy_id"].combine_chunks().flatten().to_pylist()
    )
    assert all(
        len(train_vacancy_ids.intersection(row.vacancy_ids)) == 300 for row in results
    )
    assert np.mean(
        [
            targets[row.user_id] in row.vacancy_ids[:100]
            for row in results
            if row.is_target
        ]
    ) > 300 / len(train_vacancy_ids)


def test_target_sessions_do_not_leak_into_holdout_factors(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    target_session_ids = set(
        run_reference_query("last_session_targets", awkward_dir)[
            "session_id"
        ].to_pylist()
    )
    for session in [*tables["train_sessions"], *tables["test_sessions"]]:
        if session["session_id"] in target_session_ids:
            session["vacancy_id"] = ["v_424242"] * len(session["vacancy_id"])
    before, after = (
        vectors_by_key(
            jobs.factor_model_train_holdout(spark, data_dir).toArrow(), "id", "factors"
        )
        for data_dir in (awkward_dir, write_tables(tables, tmp_path))
    )
    assert before.keys() == after.keys()
    assert all(np.allclose(before[id], after[id], atol=1e-4) for id in before)


@pytest.fixture(scope="module")
def trained(spark, board_dir, tmp_path_factory) -> tuple[str, dict[str, np.ndarray]]:
    model_dir = str(tmp_path_factory.mktemp("towers"))
    return model_dir, vectors_by_key(
        jobs.two_tower_train(spark, board_dir, model_dir=model_dir).toArrow(),
        "id",
        "vector",
    )


def test_two_tower_ranks_targets_above_negatives_for_held_out_users(board_dir, trained):
    _, vectors = trained
    targets = run_reference_query("last_session_targets", board_dir).to_pylist()
    vacancy_ids = run_reference_query("vacancy_attributes", board_dir)[
        "vacancy_id"
    ].to_pylist()
    assert set(vectors) == {*vacancy_ids, *(row["user_id"] for row in targets)}
    held_out = [
        (row["user_id"], row["targets"][0]) for row in targets if row["is_test"]
    ]
    assert (
        pairwise_accuracy(
            vectors, [(user, target) for user, target in held_out if target in vectors]
        )
        > 0.7
    )


def test_two_tower_from_stored_inputs_ranks_targets_above_negatives_on_large_holdout(
    spark, large_board_dir, tmp_path
):
    result_df = jobs.two_tower_from_stored_inputs(
        spark, large_board_dir, out=str(tmp_path)
    )
    vectors = vectors_by_key(result_df.toArrow(), "id", "vector")
    targets = run_reference_query("last_session_targets", large_board_dir).to_pylist()
    held_out = [
        (row["user_id"], row["targets"][0]) for row in targets if row["is_test"]
    ]
    assert len(held_out) > 100
    assert (
        pairwise_accuracy(
            vectors, [(user, target) for user, target in held_out if target in vectors]
        )
        > 0.75
    )
    assert spark.read.parquet(f"{tmp_path}/lists").count() == len(
        run_reference_query("user_history_sequences", large_board_dir)
    )
