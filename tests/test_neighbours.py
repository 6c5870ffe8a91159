import logging

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shortlist.evaluation.jobs import clustered_search_recall, factor_map
from shortlist.functions.vectors import from_matrix, unit_rows
from shortlist.operators import neighbours
from shortlist.operators.distances import COSINE, DOT
from shortlist.operators.neighbours import TileSize, exact_neighbours
from shortlist.retrieval import jobs
from tests.compare import run_reference_query, vectors_by_key


def make_points_df(spark, prefix: str, matrix: np.ndarray):
    ids = [f"{prefix}{i}" for i in range(len(matrix))]
    return spark.createDataFrame(pa.table({"id": ids, "vector": from_matrix(matrix)}))


def pairwise_distances(queries: np.ndarray, items: np.ndarray, metric) -> np.ndarray:
    return (
        (1 - unit_rows(queries) @ unit_rows(items).T).round(9)
        if metric.cosine
        else -queries @ items.T
    )


def coarse_vectors(count: int, seed: int) -> np.ndarray:
    """Generate vectors with few distinct directions so that most distances tie. The first vector is all zeros."""
    vectors = np.random.default_rng(seed).integers(-2, 3, (count, 3)).astype(float)
    vectors[0] = 0
    return vectors


@pytest.mark.parametrize(
    ("metric", "k", "size"),
    [
        (COSINE, 7, TileSize()),
        (COSINE, 7, TileSize(20, 300)),
        (DOT, 7, TileSize(20, 300)),
        (DOT, 999, TileSize(99, 600)),
    ],
)
def test_exact_search_matches_brute_force_for_any_tiling(
    spark, monkeypatch, metric, k, size
):
    monkeypatch.setattr(neighbours, "_MERGE_FAN_IN", 3)
    queries = coarse_vectors(30, 1)
    items = coarse_vectors(500, 2)
    results = exact_neighbours(
        make_points_df(spark, "q", queries),
        make_points_df(spark, "i", items),
        k,
        metric,
        size,
    ).collect()
    assert len(results) == len(queries)
    distances = pairwise_distances(queries, items, metric)
    for row in results:
        expected = sorted(
            (distance, f"i{item}")
            for item, distance in enumerate(distances[int(row.id[1:])])
        )[:k]
        assert list(zip(row.distances, row.neighbours)) == expected


def test_queries_and_items_can_share_a_source_dataframe(spark):
    points_df = make_points_df(
        spark, "p", np.array([[1, 0], [0, 1], [2, 0.1], [0.1, 2]])
    )
    result_df = exact_neighbours(
        points_df.filter("id < 'p2'"), points_df.filter("id >= 'p2'"), 1, COSINE
    )
    assert {row.id: row.neighbours for row in result_df.collect()} == {
        "p0": ["p2"],
        "p1": ["p3"],
    }


def test_excluded_items_are_replaced_by_next_nearest(spark):
    items = np.arange(40.0)[:, None]
    excluded_pairs = [
        *(("q0", f"i{n}") for n in range(5, 40)),
        *(("q1", f"i{n}") for n in range(40)),
        ("q2", "unknown"),
    ]
    exclusions_df = spark.createDataFrame(
        pa.table(list(zip(*excluded_pairs)), ["id", "item"])
    )
    queries_df = make_points_df(spark, "q", np.ones((4, 1)))
    result_df = exact_neighbours(
        queries_df,
        make_points_df(spark, "i", items),
        2,
        DOT,
        TileSize(2, 15),
        exclusions_df,
    )
    top_ids = ["i39", "i38"]
    assert {row.id: row.neighbours for row in result_df.collect()} == {
        "q0": ["i4", "i3"],
        "q1": [],
        "q2": top_ids,
        "q3": top_ids,
    }


def test_retrieval_jobs_reach_90_percent_recall_scanning_a_subset_of_vacancies(
    spark, large_board_dir, caplog
):
    users, vacancies = (
        vectors_by_key(
            pq.read_table(f"{large_board_dir}/{kind}_factors.parquet"),
            f"{kind}_id",
            "factors",
        )
        for kind in ("user", "vacancy")
    )
    matrix = np.array(list(vacancies.values()))
    index_by_id = {id: i for i, id in enumerate(vacancies)}
    with caplog.at_level(logging.INFO, "shortlist.operators.clustered"):
        cosine_df = jobs.factor_retrieval(spark, large_board_dir)
        dot_pairs_df = jobs.inner_product_retrieval(spark, large_board_dir)
    assert len(caplog.records) == 2 and all(
        scanned < total / 3
        for scanned, total in (record.args for record in caplog.records)
    )
    grouped_df = dot_pairs_df.groupBy("user_id").agg(
        F.expr("sort_array(collect_list(struct(pos, vacancy_id, score))) AS e")
    )
    dot_df = grouped_df.selectExpr(
        "user_id",
        "e.vacancy_id AS vacancy_ids",
        "transform(e.score, s -> -s) AS distances",
    )
    assert cosine_df.count() == len(users)

    for result_df, metric, k in ((cosine_df, COSINE, 300), (dot_df, DOT, 100)):
        # The index was calibrated on the users with the lowest hashes, so evaluate it on those with the highest.
        rows, recalls = (
            result_df.orderBy(F.xxhash64("user_id").desc()).limit(200).collect(),
            [],
        )
        for row, true_distances in zip(
            rows,
            pairwise_distances(
                np.array([users[row.user_id] for row in rows]), matrix, metric
            ),
        ):
            candidate_distances = true_distances[
                [index_by_id[id] for id in row.vacancy_ids]
            ]
            assert len(set(row.vacancy_ids)) == k and row.distances == sorted(
                row.distances
            )
            assert np.allclose(row.distances, candidate_distances, rtol=0, atol=1e-5)
            recalls.append(
                np.mean(candidate_distances <= np.sort(true_distances)[k - 1] + 1e-9)
            )
        assert np.mean(recalls) >= 0.9


def test_recall_report_measures_index_recall_loss_on_evaluation_users(spark, board_dir):
    report = clustered_search_recall(spark, board_dir).orderBy("depth").collect()
    n_users = len(
        set(
            run_reference_query("exact_cosine_neighbours", board_dir)[
                "user_id"
            ].to_pylist()
        )
    )
    assert [(row.depth, row.n_entries) for row in report] == [
        (depth, depth * n_users) for depth in (10, 100, 300)
    ]
    assert (
        1 > report[-1].recall >= 0.9
        and report[0].recall >= report[-1].recall
        and report[0].share_seen < 0.8
    )


def test_factor_map_projects_onto_top_two_principal_components(spark, awkward_dir):
    vectors = {}
    for kind in ("user", "vacancy"):
        vectors |= vectors_by_key(
            pq.read_table(f"{awkward_dir}/{kind}_factors.parquet"),
            f"{kind}_id",
            "factors",
        )
    coordinates = {
        row.id: (row.x, row.y) for row in factor_map(spark, awkward_dir).collect()
    }
    assert coordinates.keys() == vectors.keys()
    top_eigenvalues = np.linalg.eigvalsh(
        np.cov(unit_rows(np.array(list(vectors.values()))).T)
    )[:-3:-1]
    assert np.cov(np.array(list(coordinates.values())).T) == pytest.approx(
        np.diag(top_eigenvalues)
    )
