"""Estimate the high-curvature directions of the loss, used to precondition the optimizer.

The loss grows with the row count while the penalty stays fixed, so without preconditioning larger
datasets need more passes. The directions are estimated from a bounded sample of the rows. They only
affect the search direction: every pass still reads all rows, and the optimum is unchanged.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from rolesieve.models.sparse import BandedRows, SparseRows

SAMPLE_ROWS = 10_000
MAX_DIRECTIONS = 256
# Caps the directions matrix at 32 MB, regardless of the number of features.
MAX_CELLS = 1 << 23
MATMUL_BATCH_SIZE = 32
POWER_ITERATIONS = 2


class PrincipalComponents(NamedTuple):
    """Orthonormal ``directions``, one per row, and the data's mean squared projection onto each."""

    directions: np.ndarray
    variances: np.ndarray


def compute_principal_components(
    matrices: RDD, slopes: np.ndarray
) -> PrincipalComponents:
    """Estimate the principal components of the sparse columns after regressing out the dense ones.

    ``matrices`` is an RDD of ``BandedRows`` with the dense columns last, and ``slopes`` holds the
    regression coefficients. The sample consists of the distinct rows with the smallest hashes, so
    it is independent of partitioning and row order.
    """
    min_hashes = matrices.map(lambda matrix: np.unique(matrix.hashes())[:SAMPLE_ROWS])
    cutoff = min_hashes.treeReduce(
        lambda left, right: np.union1d(left, right)[:SAMPLE_ROWS]
    )[-1]

    def sample_rows(matrix: BandedRows) -> Iterator[tuple[int, tuple]]:
        hashes = matrix.hashes()
        return (
            (int(hashes[row]), entries)
            for row, entries in matrix.entries(hashes <= cutoff)
        )

    def estimate_components(sample: list[tuple[int, tuple]]) -> PrincipalComponents:
        columns, values = zip(*(entries for _, entries in sorted(sample)), strict=True)
        offsets = np.cumsum([0, *map(len, columns)])
        rows = SparseRows(
            offsets, np.hstack(columns), np.hstack(values), sum(slopes.shape)
        )
        return _randomized_svd(rows, slopes.astype(np.float32))

    distinct_rows = matrices.flatMap(sample_rows).reduceByKey(lambda first, _: first, 1)
    return distinct_rows.coalesce(1).glom().map(estimate_components).collect()[0]


def _randomized_svd(sample: SparseRows, slopes: np.ndarray) -> PrincipalComponents:
    """Compute a randomized singular value decomposition (Halko, Martinsson and Tropp, 2011)."""
    rows = BandedRows(sample)
    columns = BandedRows(sample.transposed())
    n_rows = len(sample.offsets) - 1
    n_sparse = slopes.shape[1]

    def matmul(vectors: np.ndarray) -> np.ndarray:
        return _batched_matmul(rows, np.hstack([vectors, -vectors @ slopes.T]), n_rows)

    def matmul_transposed(vectors: np.ndarray) -> np.ndarray:
        sparse, dense = np.hsplit(
            _batched_matmul(columns, vectors, sample.width), [n_sparse]
        )
        return sparse - dense @ slopes

    rank = min(MAX_DIRECTIONS, MAX_CELLS // sample.width, n_rows, n_sparse)
    sketch = matmul_transposed(
        np.random.default_rng(0).standard_normal((rank, n_rows), np.float32)
    )
    for _ in range(POWER_ITERATIONS):
        sketch = matmul_transposed(_orthonormalize(matmul(sketch))[0])
    directions, eigenvalues = _orthonormalize(sketch)
    return PrincipalComponents(directions, eigenvalues / n_rows)


def _batched_matmul(matrix: BandedRows, vectors: np.ndarray, n_rows: int) -> np.ndarray:
    """Apply ``matrix.times`` to the vectors in batches, storing the result in single precision."""
    products = np.empty((len(vectors), n_rows), np.float32)
    for start in range(0, len(vectors), MATMUL_BATCH_SIZE):
        batch = slice(start, start + MATMUL_BATCH_SIZE)
        products[batch] = matrix.times(vectors[batch])
    return products


def _orthonormalize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular vectors spanning the input rows, and their squared singular values."""
    vectors = vectors.astype(np.float64)
    evals, evecs = np.linalg.eigh(vectors @ vectors.T)
    mask = evals > 1e-10 * evals.max(initial=1.0)
    return ((evecs[:, mask] / np.sqrt(evals[mask])).T @ vectors).astype(
        np.float32
    ), evals[mask]
