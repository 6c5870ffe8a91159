import math

import numpy as np
import pyarrow as pa
import pytest

from shortlist.functions.vectors import unit_rows
from shortlist.llm import jobs, statements
from shortlist.llm.links import connected_components
from shortlist.llm.range_join import cluster_duplicate_embeddings, assign_to_pivots
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, expected_link_classes

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def brute_force_classes(rows: list[tuple], min_cosine: float) -> list[tuple]:
    valid_vectors = {
        i: unit_rows(np.float32([vector]).astype(float))[0]
        for i, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and any(vector)
        and np.isfinite(vector).all()
    }
    links = [
        (left, right)
        for left, a in valid_vectors.items()
        for right, b in valid_vectors.items()
        if left < right
        and rows[left][2] == rows[right][2]
        and len(a) == len(b)
        and a @ b >= min_cosine
    ]
    return expected_link_classes([row[0] for row in rows], links)


@pytest.mark.parametrize("cell_size", [12, 2048])
def test_join_matches_brute_force_regardless_of_cell_size(spark, cell_size):
    rng = np.random.default_rng(0)
    dense_cluster = np.array([1, 2, 3, 4, 5]) + rng.normal(size=(120, 5))
    vectors = [
        *rng.normal(size=(300, 5)),
        *dense_cluster,
        *[dense_cluster[0]] * 60,
        1e30 * dense_cluster[1],
        1e-30 * dense_cluster[1],
    ]
    rows = [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1.0, None, 1.0, 1.0, 1.0],
        [math.nan] * 5,
        [math.inf] * 5,
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (2000, [1.0, 1.0], 0),
        (2001, [2.0, 2.1], 0),
        (2002, [1.0, 1.0], None),
        (2003, [1.0, 1.0], None),
    ]
    rows += [rows[0], (None, rows[2][1], 0), (None, [1.0], 7)]

    classes = cluster_duplicate_embeddings(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), 0.93, cell_size
    ).collect()

    assert sorted((tuple(row)[:3] for row in classes), key=repr) == brute_force_classes(
        rows, 0.93
    )
    representatives = [row for row in classes if row.kept]
    assert len(representatives) == len({row.class_id for row in classes}) and all(
        row.vec_id == row.class_id for row in representatives
    )


def test_vectors_in_well_separated_clusters_are_rarely_replicated():
    rng = np.random.default_rng(0)
    pivots = unit_rows(rng.normal(size=(50, 64)))
    vectors = unit_rows(
        pivots[rng.integers(50, size=1000)] + rng.normal(0, 0.05, (1000, 64))
    )
    nearest_pivot, membership = assign_to_pivots(
        vectors, pivots, radius=math.sqrt(2 - 2 * 0.93)
    )
    assert membership[np.arange(1000), nearest_pivot].all() and membership.sum() < 1100


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = np.random.default_rng(0).permutation(100)
    edges_df = spark.createDataFrame(
        pa.table({"a": [*chain[:-1], 500, 7], "b": [*chain[1:], 501, 7]})
    )
    assert sorted(connected_components(edges_df).collect()) == [
        (node, 0) for node in range(1, 100)
    ] + [(501, 500)]


def test_job_matches_reference_sql(spark, corpus_dir, corpus_database):
    expected = corpus_database.sql(statements.EMBEDDING_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(jobs.embedding_duplicates(spark, corpus_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_duplicate_embeddings(make_df(spark, [], EMBEDDINGS_SCHEMA), 0.9).count()
        == 0
    )
