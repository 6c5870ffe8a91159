"""Tests for searches that skip most full distance computations, using compressed codes or exact norm-based pruning."""

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from shortlist.functions.vectors import to_matrix
from shortlist.operators.distances import COSINE
from shortlist.retrieval import jobs
from tests.compare import run_reference_query
from tests.test_neighbours import pairwise_distances


def recall_at_k(
    neighbour_lists: list[tuple[list[int], list[float]]], distances: np.ndarray, k: int
) -> float:
    """Return mean recall@k, asserting that each list has k distinct items with sorted, accurate distances."""
    hits = []
    for (items, reported_distances), true_distances in zip(
        neighbour_lists, distances, strict=True
    ):
        assert len(set(items)) == k and reported_distances == sorted(reported_distances)
        assert np.allclose(reported_distances, true_distances[items], rtol=0, atol=1e-5)
        hits.append(true_distances[items] <= np.sort(true_distances)[k - 1] + 1e-6)
    return np.mean(hits)


def test_saved_index_computes_full_distances_for_under_10_percent_of_vacancies(
    spark, large_board_dir
):
    result = (
        jobs.saved_index_retrieval(spark, large_board_dir)
        .withColumn("order", F.xxhash64("id"))
        .toArrow()
    )
    users, vacancies = (
        result.filter(pc.field("kind") == kind) for kind in ("user", "vacancy")
    )
    pairs = run_reference_query("user_vacancy_rollup", large_board_dir)
    assert sorted(result["id"].to_pylist()) == sorted(
        {*pairs["user_id"].to_pylist(), *pairs["vacancy_id"].to_pylist()}
    )
    assert (
        len(vacancies) >= 10_000
        and 300 <= pc.mean(users["n_compared"]).as_py() < len(vacancies) / 10
    )
    assert (
        not len(pc.list_flatten(vacancies["vacancy_ids"]))
        and not pc.max(vacancies["n_compared"]).as_py()
    )

    # The index was calibrated on the users with the lowest hashes, so evaluate it on those with the highest.
    eval_users = users.sort_by("order")[-400:]
    index_by_id = {id: i for i, id in enumerate(vacancies["id"].to_pylist())}
    neighbour_lists = [
        ([index_by_id[id] for id in row["vacancy_ids"]], row["distances"])
        for row in eval_users.to_pylist()
    ]
    distances = pairwise_distances(
        *(to_matrix(table["factors"], np.float64) for table in (eval_users, vacancies)),
        COSINE,
    )
    assert recall_at_k(neighbour_lists, distances, 300) >= 0.9


def test_empty_log_yields_no_candidates(spark, empty_dir):
    assert jobs.saved_index_retrieval(spark, empty_dir).count() == 0
