"""Small embedding tables for tests and a brute-force reference implementation of Lloyd's algorithm."""

import hashlib
import math

import numpy as np
import pyarrow as pa

from tests.llm.corpus import make_df

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def edge_case_embeddings(dim: int, n_rows: int = 600) -> list[tuple]:
    """Generate coarse vectors with many ties (a third are identical), plus invalid, duplicate and null-ID rows."""
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-2, 3, (n_rows, dim)) / 1000).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [
        (vec_id, vector, vec_id % 4 or None)
        for vec_id, vector in enumerate(vectors.tolist(), -5)
    ]
    tail = vectors[1, 1:].tolist()
    invalid_vectors = [
        None,
        [],
        tail,
        *([bad_value, *tail] for bad_value in (None, math.nan, math.inf, -math.inf)),
    ]
    extra_rows = [
        (None, [0.5, *tail], 1),
        (2**63 - 1, [-0.0] * dim, 2),
        (7, [300.0, *tail], 3),
        rows[1],
        rows[1],
    ]
    return (
        [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, -50)]
        + rows
        + extra_rows
    )


def write_embeddings(spark, output_dir, rows: list[tuple]) -> str:
    make_df(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(
        f"{output_dir}/embeddings.parquet"
    )
    return str(output_dir)


def quantize_valid_rows(rows: list[tuple], dim: int, scale: int) -> list[tuple]:
    """Keep rows with finite vectors of length `dim` and quantize those vectors to integers."""
    matching_dim_rows = [row for row in rows if len(row[1] or ()) == dim]
    finite_rows = [
        row
        for row in matching_dim_rows
        if all(value is not None and math.isfinite(value) for value in row[1])
    ]
    return [
        (vec_id, [math.floor(scale * value) for value in vector], label)
        for vec_id, vector, label in finite_rows
    ]


def lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, n_iterations: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final cluster assignments, squared distances and centroids."""
    centroids = centroids.copy()
    for remaining in range(n_iterations, -1, -1):
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        assignments = distances.argmin(axis=1)
        for cluster in set(assignments) if remaining else ():
            centroids[cluster] = (
                points[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    return assignments, distances.min(axis=1), centroids


def digest(values) -> str:
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def make_blobs(n_rows: int, dim: int, n_blobs: int) -> np.ndarray:
    """Generate integer vectors assigned round-robin to well-separated clusters."""
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (n_blobs, dim))
    return centres[np.arange(n_rows) % n_blobs] + rng.integers(-100, 100, (n_rows, dim))
