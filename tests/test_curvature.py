"""Tests for preconditioning high-curvature directions in large fits, using synthetic data."""

import numpy as np
import pytest

from rolesieve.models import curvature, softmax
from rolesieve.models.sparse import BandedRows, SparseRows
from tests.test_large_fits import N_CLASSES, N_ROWS, make_phrase_examples


def compute_principal_directions(spark, dense, n_partitions):
    def to_banded_rows(block):
        empty = SparseRows(
            np.zeros(len(block) + 1, int), np.zeros(0, int), np.zeros(0), width=0
        )
        return BandedRows(
            empty.followed_by(np.hstack([block, np.ones((len(block), 1))]))
        )

    matrices = spark.sparkContext.parallelize(
        map(to_banded_rows, np.array_split(dense, n_partitions)), n_partitions
    )
    return curvature.compute_principal_components(
        matrices, np.zeros((1, dense.shape[1]))
    )


def test_preconditioned_fit_reaches_same_optimum_in_fewer_iterations(
    spark, monkeypatch, caplog
):
    fit_args = (make_phrase_examples(spark, 100), N_ROWS, N_CLASSES, 400)
    [preconditioned] = softmax.fit_softmax(*fit_args, max_iterations=15)
    assert "not converged" not in caplog.text
    monkeypatch.setattr(softmax, "SMALL_FIT_ROWS", N_ROWS)
    [baseline] = softmax.fit_softmax(*fit_args)
    assert np.abs(preconditioned - baseline).max() < 0.01
    softmax.fit_softmax(*fit_args, max_iterations=15)
    assert "not converged" in caplog.text


def test_directions_are_invariant_to_partitioning_order_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(curvature, "SAMPLE_ROWS", 12)
    rng = np.random.default_rng(3)
    dense = rng.random((60, 30)) * (rng.random((60, 30)) < 0.3)
    baseline = compute_principal_directions(spark, dense, 1)
    repartitioned = compute_principal_directions(
        spark, rng.permutation(dense.repeat(3, axis=0)), 4
    )
    assert np.array_equal(baseline.directions, repartitioned.directions)
    assert np.allclose(
        baseline.directions @ baseline.directions.T, np.eye(12), atol=1e-5
    )


@pytest.mark.parametrize("width", [0, 5])
def test_rows_without_features_yield_no_principal_directions(spark, width):
    assert compute_principal_directions(
        spark, np.zeros((8, width)), 2
    ).directions.shape == (0, width)
