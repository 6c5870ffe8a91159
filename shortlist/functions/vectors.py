"""Vector arithmetic on array columns, and conversions between Arrow and NumPy on executors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants for the SplitMix64 generator.
_SPLITMIX_STEP = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two array columns in double precision."""
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0d, (total, term) -> total + term)"
    )


def weighted_sum(terms: str, dim: int) -> Column:
    """Compute the weighted sum of an array of `struct(weight, vector)` in double precision, or `dim` zeros if empty."""
    return F.expr(
        f"aggregate({terms}, array_repeat(0d, {dim}), "
        "(total, term) -> zip_with(total, term.vector, (a, b) -> a + term.weight * double(b)))"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dtype=np.float32) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten().to_numpy().astype(dtype, copy=False).reshape(len(vectors), -1)
    )


def from_matrix(matrix: np.ndarray, dtype=np.float32) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dim, matrix.astype(dtype).ravel()
    )


def random_signs(seeds: np.ndarray, dim: int) -> np.ndarray:
    """Generate a deterministic vector of -1 and 1 values for each integer seed, from the bits of SplitMix64 output."""
    bits = seeds.astype(np.uint64)[:, None] + np.arange(
        1, dim // 64 + 2, dtype=np.uint64
    ) * np.uint64(_SPLITMIX_STEP)
    for shift, multiplier in _SPLITMIX_ROUNDS:
        bits = (bits ^ bits >> shift) * np.uint64(multiplier)
    return (
        np.unpackbits(bits.astype("<u8").view(np.uint8), axis=1, count=dim)
        * np.float32(2)
        - 1
    )


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))[:, None]
    return (matrix / np.where(norms > 0, norms, 1)).astype(matrix.dtype, copy=False)
