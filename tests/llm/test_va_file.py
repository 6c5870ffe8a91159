import numpy as np
import pyarrow as pa
import pytest

from shortlist.llm import jobs
from shortlist.llm.va_file import (
    ClusteringSettings,
    Grid,
    cluster_vectors,
    compute_distance_bounds,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_df
from tests.llm.vectors import (
    make_blobs,
    digest,
    lloyd_kmeans,
    edge_case_embeddings,
    quantize_valid_rows,
    write_embeddings,
)

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    valid_rows = sorted(
        quantize_valid_rows(rows, 64, 256),
        key=lambda row: (row[0] is None, digest([f"2:{row[0]}"]), row[1]),
    )
    points = np.array([vector for _, vector, _ in valid_rows])
    assignments, distances, centroids = lloyd_kmeans(points, points[:40], 5)
    results = (
        (
            vec_id,
            cluster,
            distance,
            int(distances[assignments == cluster].sum()),
            int(distances.sum()),
        )
        for (vec_id, *_), cluster, distance in zip(
            valid_rows, assignments.tolist(), distances.tolist()
        )
    )
    return sorted(((*row, digest(centroids[row[1]])) for row in results), key=repr)


@pytest.mark.parametrize("bits", [1, 3, 6, 8])
def test_codes_are_bit_packed_and_bounds_contain_true_distances(bits):
    vectors = np.random.default_rng(bits).integers(-300, 500, (400, 11))
    grid = Grid.fit(vectors[:30], vectors.min(), vectors.max(), bits)
    centroids = vectors[-9:]
    approximations = grid.encode(vectors)
    lower, upper = compute_distance_bounds(
        grid.decode(approximations), grid.lookup_tables(centroids)
    )
    distance_to_mean = np.square(vectors - centroids.sum(axis=0) // 9).sum(
        axis=1, keepdims=True
    )
    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    assert len(approximations[0].as_py()) == -(-11 * bits // 8)
    assert (lower + distance_to_mean <= distances).all() and (
        distances <= upper + distance_to_mean
    ).all()


def test_fine_grid_fetches_few_vectors_and_matches_coarse_grid_clusters(spark):
    vectors_df = make_df(
        spark,
        list(enumerate((10**7 + make_blobs(900, 16, 30)).tolist())),
        VECTORS_SCHEMA,
    )
    configs = (ClusteringSettings(n_clusters=8, rounds=1, bits=bits) for bits in (6, 1))
    fine, coarse = (
        collect_sorted_rows(cluster_vectors(vectors_df, config)[0])
        for config in configs
    )
    assert [row[:3] for row in fine] == [row[:3] for row in coarse]
    assert (
        np.mean([row[3] for row in fine])
        < 0.2
        < 0.8
        < np.mean([row[3] for row in coarse])
    )


def test_job_matches_brute_force_with_edge_cases_ties_and_skew(
    spark, tmp_path, like_a_cluster
):
    rows = edge_case_embeddings(64)
    assert collect_sorted_rows(
        jobs.embedding_clusters(spark, write_embeddings(spark, tmp_path, rows))
    ) == brute_force_clusters(rows)


def test_job_matches_brute_force(spark, corpus_dir, corpus_database):
    rows = corpus_database.sql(
        "SELECT vec_id, embedding, label FROM embeddings"
    ).fetchall()
    assert collect_sorted_rows(
        jobs.embedding_clusters(spark, corpus_dir)
    ) == brute_force_clusters(rows)


def test_small_input_yields_singleton_clusters_and_empty_input_yields_no_rows(
    spark, tmp_path
):
    rows = [(1, [3, 4]), (2, None), (3, []), (4, [-9, 0])]
    assignments_df, centroids_df = cluster_vectors(
        make_df(spark, rows, VECTORS_SCHEMA), ClusteringSettings(rounds=1)
    )
    assert collect_sorted_rows(
        assignments_df.join(centroids_df, "cluster").select("vec_id", "centroid")
    ) == [rows[0], rows[3]]
    assert (
        jobs.embedding_clusters(spark, write_embeddings(spark, tmp_path, [])).count()
        == 0
    )


@pytest.mark.parametrize("other", [[1, 2, 3], [2**32, 0]])
def test_rejects_dimension_mismatch_and_distance_overflow(spark, other):
    with pytest.raises(ValueError):
        cluster_vectors(make_df(spark, [(1, [3, 4]), (2, other)], VECTORS_SCHEMA))


@pytest.mark.parametrize("rounds", [0, 1])
def test_clustering_warm_starts_from_previous_centroids(spark, rounds):
    initial_centroids = 3 * make_blobs(6, 5, 6)
    new_vectors = make_blobs(300, 5, 9)
    initial_df = spark.createDataFrame(
        list(enumerate(initial_centroids.tolist()))[::-1],
        "cluster int, centroid array<bigint>",
    )
    vectors_df = make_df(spark, list(enumerate(new_vectors.tolist())), VECTORS_SCHEMA)
    assignments_df, centroids_df = cluster_vectors(
        vectors_df, ClusteringSettings(rounds=rounds), initial_df
    )
    expected_clusters, expected_distances, expected_centroids = lloyd_kmeans(
        new_vectors, initial_centroids, rounds
    )
    assert [row[1:3] for row in sorted(assignments_df.collect())] == list(
        zip(expected_clusters, expected_distances)
    )
    assert [
        row.centroid for row in sorted(centroids_df.collect())
    ] == expected_centroids.tolist()
    empty_df, unchanged_centroids_df = cluster_vectors(
        vectors_df.limit(0), ClusteringSettings(rounds=rounds), initial_df
    )
    assert empty_df.count() == 0 and collect_sorted_rows(
        unchanged_centroids_df
    ) == collect_sorted_rows(initial_df)
