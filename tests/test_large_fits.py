"""Tests for large fits whose optimizer steps run on the executors, using synthetic data."""

from itertools import count

import numpy as np
import pytest
from pyspark import RDD, SparkContext, cloudpickle
from pyspark.ml.linalg import SparseVector

from rolesieve.models import cluster_search, curvature, softmax
from rolesieve.models.lbfgs import minimize_batch
from rolesieve.sources import scratch

N_ROWS, N_CLASSES = 6_400, 3


def make_phrase_examples(spark, n_phrases):
    """Generate training rows, each with a few four-term phrases drawn from a Zipf distribution."""
    rng = np.random.default_rng(5)
    frequencies = 1 / np.arange(1, n_phrases + 1)
    phrase_weights = rng.normal(size=(n_phrases, N_CLASSES)) / 2
    records = []
    for i in range(N_ROWS):
        phrases = np.unique(rng.choice(n_phrases, 5, p=frequencies / frequencies.sum()))
        terms = (phrases[:, None] * 4 + np.arange(4)).ravel()
        vector = SparseVector(
            n_phrases * 4, terms, np.full(len(terms), len(terms) ** -0.5)
        )
        scores = phrase_weights[phrases].sum(axis=0) + rng.gumbel(size=N_CLASSES)
        records.append((vector, int(scores.argmax()), i % 2 + 1))
    return spark.createDataFrame(records, ["features", "class_index", "fold"])


@pytest.mark.parametrize("held_out", [(None,), (1, 2, None)])
def test_extra_iterations_do_not_collect_gradients_to_driver(
    spark, monkeypatch, held_out
):
    examples_df = make_phrase_examples(spark, 100)
    original_collect = RDD.collect
    collected_bytes = []

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        collected_bytes[-1] += len(cloudpickle.dumps(result))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    for max_iterations in (1, 4):
        collected_bytes.append(0)
        softmax.fit_softmax(
            examples_df, N_ROWS, N_CLASSES, 400, 0, held_out, max_iterations
        )
    gradient_bytes = (N_CLASSES - 1) * 400 * 8
    assert collected_bytes[0] > gradient_bytes > collected_bytes[1] - collected_bytes[0]


def test_extra_partitions_do_not_collect_partial_sums_to_driver(spark, monkeypatch):
    examples_df = make_phrase_examples(spark, 100)
    original_collect = RDD.collect
    collected_bytes = []

    def collect_and_record_size(rdd):
        result = original_collect(rdd)
        collected_bytes[-1] += len(cloudpickle.dumps(result))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    monkeypatch.setattr(curvature, "SAMPLE_ROWS", 12)
    for n_partitions in (1, 5):
        collected_bytes.append(0)
        softmax.fit_softmax(
            examples_df.repartition(n_partitions), N_ROWS, N_CLASSES, 400, 0, [None], 1
        )
    partial_sum_bytes = 400 * 8
    assert (
        collected_bytes[0] > partial_sum_bytes > collected_bytes[1] - collected_bytes[0]
    )


def test_tasks_scale_with_cores_and_cover_all_rows(spark, monkeypatch):
    rows_per_task = []

    def count_rows(_spark, blocks, *_args):
        rows_per_task.extend(
            blocks.map(lambda block: len(block.classes)).glom().map(sum).collect()
        )
        return []

    examples_df = make_phrase_examples(spark, 100).repartition(24)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    monkeypatch.setattr(softmax, "MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr(softmax, "minimize_on_executors", count_rows)
    softmax.fit_softmax(examples_df, N_ROWS, N_CLASSES, 400)
    assert len(rows_per_task) == 6
    assert sum(rows_per_task) == N_ROWS and max(rows_per_task) < 2 * min(rows_per_task)


@pytest.mark.parametrize("loses_cache", [False, True])
def test_executor_optimizer_matches_driver_optimizer(
    spark, monkeypatch, tmp_path, loses_cache
):
    rng = np.random.default_rng(2)
    blocks = [
        (rng.normal(size=(9, 4)) * [1, 2, 5, 9], rng.normal(size=(3, 9)))
        for _ in range(7)
    ]
    for _, targets in blocks:
        targets[1] = 0
    initial_points = [np.zeros(4)] * 3

    def compute_loss_and_gradient(points, block):
        residuals = np.array(
            [block[0] @ point - block[1][i] for i, point in points.items()]
        )
        return (residuals**2).sum(axis=1) / 2, residuals @ block[0]

    def add_l2_penalty(point, loss, gradient):
        return loss + point @ point / 2, gradient + point

    def evaluate(points):
        sums = map(
            sum,
            zip(
                *(compute_loss_and_gradient(points, block) for block in blocks),
                strict=True,
            ),
        )
        return list(map(add_l2_penalty, points.values(), *sums))

    pass_counter = count(1)
    original_trials = cluster_search._trials
    cached_rdds = []

    def get_trials_with_cache_loss(searches):
        if next(pass_counter) == 6 and loses_cache:
            for rdd in cached_rdds:
                rdd.unpersist(blocking=True)
        cached_rdds.extend([searches, original_trials(searches)])
        return cached_rdds[-1]

    monkeypatch.setattr(cluster_search, "_trials", get_trials_with_cache_loss)
    monkeypatch.setattr(cluster_search, "PASSES_PER_SNAPSHOT", 3)
    monkeypatch.setattr(cluster_search, "GRADIENTS_PER_TASK", 2)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    blocks_rdd = spark.sparkContext.parallelize(blocks, 3)
    results = cluster_search.minimize_on_executors(
        spark,
        blocks_rdd,
        initial_points,
        compute_loss_and_gradient,
        add_l2_penalty,
        np.copy,
        50,
    )
    expected = minimize_batch(initial_points, evaluate, np.copy, 50)
    for executor_result, driver_result in zip(results, expected, strict=True):
        assert np.allclose(
            executor_result.point, driver_result.point, rtol=0, atol=1e-10
        )
        assert not executor_result.is_exhausted
    assert next(pass_counter) > 7
    assert not any(tmp_path.iterdir()) and not any(rdd.is_cached for rdd in cached_rdds)
