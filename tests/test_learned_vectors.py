"""Tests for the sequence model, the text encoder and the two-tower model's improvement from training."""

import logging
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from shortlist.catalogue import jobs as catalogue
from shortlist.functions.vectors import unit_rows
from shortlist.operators import partitions
from shortlist.retrieval import jobs
from shortlist.sessions.jobs import training_log
from tests.awkward import generate_edge_case_tables, write_tables
from tests.compare import connect_duckdb, run_reference_query, vectors_by_key


def load_sequences(data_dir: str) -> dict[str, list[str]]:
    sequences = defaultdict(list)
    sort_keys = [("session_end", "ascending"), ("session_id", "ascending")]
    for session in (
        run_reference_query("training_log", data_dir)
        .sort_by(sort_keys)
        .select(["user_id", "vacancy_id"])
        .to_pylist()
    ):
        sequences[session["user_id"]] += session["vacancy_id"]
    return sequences


def test_sequence_model_more_than_doubles_popularity_hit_rate_on_unseen_targets(
    spark, large_board_dir
):
    model = (
        jobs.sequence_model_train(spark, large_board_dir)
        .toArrow()
        .sort_by("vacancy_id")
    )
    sequences = load_sequences(large_board_dir)
    vectors = vectors_by_key(model, "vacancy_id", "vector")
    action_counts = Counter(id for sequence in sequences.values() for id in sequence)
    assert dict(zip(vectors, model["n_actions"].to_pylist())) == action_counts

    targets = run_reference_query("last_session_targets", large_board_dir).to_pylist()
    examples = [(sequences[row["user_id"]], row["targets"][0]) for row in targets]
    unseen = [
        (sequence, target) for sequence, target in examples if target not in sequence
    ]
    user_vectors = np.array(
        [np.mean([vectors[id] for id in sequence], axis=0) for sequence, _ in unseen]
    )
    top_indices = (
        user_vectors @ -unit_rows(np.array(list(vectors.values()))).T
    ).argsort(axis=1, kind="stable")[:, :100]
    hits = sum(
        target in candidates
        for (_, target), candidates in zip(unseen, np.array(list(vectors))[top_indices])
    )
    popular_ids = sorted(vectors, key=action_counts.get, reverse=True)[:100]
    assert len(unseen) >= 500 and user_vectors.shape[1] == 256
    assert hits > 2 * sum(target in popular_ids for _, target in unseen) > 0


def test_sequence_model_ignores_target_sessions_and_serves_from_model_dir(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    target_session_ids = set(
        run_reference_query("last_session_targets", awkward_dir)[
            "session_id"
        ].to_pylist()
    )
    for session in [*tables["train_sessions"], *tables["test_sessions"]]:
        if session["session_id"] in target_session_ids:
            session["vacancy_id"] = ["v_424242"] * len(session["vacancy_id"])
    single_action_session = {
        "session_id": "lonely",
        "user_id": "u_434343",
        "vacancy_id": ["v_434343"],
        "action_type": [2],
    }
    tables["train_sessions"].append(
        single_action_session
        | {"action_dt": tables["train_sessions"][0]["action_dt"][:1]}
    )
    model_dir = str(tmp_path / "model")
    modified_vectors, vectors = (
        vectors_by_key(
            jobs.sequence_model_train(spark, data_dir, model_dir=model_dir).toArrow(),
            "vacancy_id",
            "vector",
        )
        for data_dir in (write_tables(tables, tmp_path), awkward_dir)
    )
    assert (
        not modified_vectors.pop("v_434343").any()
        and modified_vectors.keys() == vectors.keys()
    )
    assert all(
        np.allclose(modified_vectors[id], vectors[id], atol=1e-4) for id in vectors
    )

    candidates_by_user = {
        row.user_id: row
        for row in jobs.sequence_retrieval(
            spark, awkward_dir, model_dir=model_dir
        ).collect()
    }
    histories = defaultdict(list)
    for action in run_reference_query("flat_action_table", awkward_dir).to_pylist():
        if action["vacancy_id"] in vectors:
            histories[action["user_id"]].append(vectors[action["vacancy_id"]])
    assert candidates_by_user.keys() == histories.keys()
    for user_id, row in candidates_by_user.items():
        user_vector = unit_rows(np.mean(histories[user_id], axis=0, keepdims=True))[0]
        assert row.distances == pytest.approx(
            [1 - vectors[id] @ user_vector for id in row.vacancy_ids], abs=1e-5
        )


def title_margins(vectors: dict[str, np.ndarray], data_dir: str) -> np.ndarray:
    """Return each vacancy's cosine similarity to another with the same title minus its similarity to a random one."""
    rng = np.random.default_rng(0)
    ids = list(vectors)
    margins = []
    same_title_query = "SELECT list_sort(list(vacancy_id)) FROM vacancies GROUP BY name HAVING count(*) > 1 ORDER BY 1"
    for (group,) in connect_duckdb(data_dir).sql(same_title_query).fetchall():
        for i, anchor_id in enumerate(group):
            same_title_id = group[i - rng.integers(1, len(group))]
            random_id = ids[rng.integers(len(ids))]
            margins.append(
                vectors[anchor_id] @ (vectors[same_title_id] - vectors[random_id])
            )
    return np.array(margins)


def test_empty_tables_yield_empty_models(spark, empty_dir):
    for job in (
        catalogue.text_encoder_train,
        jobs.sequence_retrieval,
        jobs.two_tower_validation,
    ):
        assert job(spark, empty_dir).count() == 0


@pytest.mark.parametrize("fan_in", [1, 16])
def test_sum_sparse_is_independent_of_fan_in(spark, monkeypatch, fan_in):
    def aggregate_by_remainder(batches) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(
            pa.Table.from_batches(batches)["id"].to_numpy() % 3 * 5000 - 1,
            return_counts=True,
        )
        return keys, np.outer(counts, [1, -2])

    monkeypatch.setattr(partitions, "_FAN_IN", fan_in)
    keys, sums = partitions.sum_sparse(
        spark.range(10, numPartitions=4), aggregate_by_remainder, 2
    )
    assert keys.tolist() == [-1, 4999, 9999] and sums.tolist() == [
        [4, -8],
        [3, -6],
        [3, -6],
    ]
