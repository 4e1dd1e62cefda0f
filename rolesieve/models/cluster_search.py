"""Minimize losses summed over a cached dataset without sending gradients to the driver.

Gradients are as large as the model, each task produces one per pass, and more rows need more passes.
Each problem's optimizer is therefore kept in its own partition, its gradients are shuffled there,
and the data tasks fetch the next trial points from the executors. The driver receives only the
number of active optimizers and the final results.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from itertools import count
from typing import Any

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from rolesieve.models.lbfgs import (
    Evaluation,
    OptimizationResult,
    Preconditioner,
    LbfgsOptimizer,
)
from rolesieve.session import broadcast
from rolesieve.sources.scratch import short_lived_folder
from rolesieve.sources.storage import literal_path

# Checkpointing the optimizers truncates lineage, so executor loss recomputes at most this many passes.
PASSES_PER_SNAPSHOT = 10
GRADIENTS_PER_TASK = 32


def minimize_on_executors(
    spark: SparkSession,
    blocks: RDD,
    starts: Sequence[np.ndarray],
    measure: Callable[
        [dict[int, np.ndarray], Any], tuple[Sequence[float], Sequence[np.ndarray]]
    ],
    objective: Callable[[np.ndarray, float, np.ndarray], Evaluation],
    precondition: Preconditioner,
    max_iterations: int,
) -> list[OptimizationResult]:
    """Run the same optimization steps as ``lbfgs.minimize_batch`` on the executors.

    ``measure`` takes the trial points of the active problems and one of the ``blocks``, and returns
    their losses and gradients on that block. ``objective`` takes a point with its loss and gradient
    summed over all blocks, and returns its evaluation.
    """
    sc, n_problems = spark.sparkContext, len(starts)
    preconditioner_bc = broadcast(spark, precondition)

    def evaluate_block(pair: tuple[Any, list]) -> Iterable[tuple[int, Evaluation]]:
        block, points = pair[0], dict(sorted(pair[1]))
        return zip(points, zip(*measure(points, block), strict=True), strict=True)

    def step_optimizers(
        entries: Iterable[tuple[int, LbfgsOptimizer | Evaluation]],
    ) -> Iterable[tuple[int, LbfgsOptimizer]]:
        optimizers, sums = {}, {}
        for problem_id, entry in entries:
            (optimizers if isinstance(entry, LbfgsOptimizer) else sums)[
                problem_id
            ] = entry
        for problem_id, optimizer in optimizers.items():
            if not optimizer.is_finished:
                optimizer.advance(
                    objective(optimizer.trial, *sums[problem_id]),
                    preconditioner_bc.value,
                )
        return optimizers.items()

    initial_states = [
        (problem_id, LbfgsOptimizer(start, max_iterations))
        for problem_id, start in enumerate(starts)
    ]
    optimizers_rdd = sc.parallelize(initial_states, n_problems).partitionBy(n_problems)
    # Each stack owns the resources of the latest pass or checkpoint and releases them after the next.
    with ExitStack() as cache_stack, ExitStack() as checkpoint_stack:
        for pass_no in count(1):
            with cache_stack.pop_all():
                cache_stack.callback(
                    optimizers_rdd.persist(StorageLevel.MEMORY_AND_DISK).unpersist
                )
                trials_rdd = _trials(optimizers_rdd)
                cache_stack.callback(
                    trials_rdd.persist(StorageLevel.MEMORY_AND_DISK).unpersist
                )
                n_active = trials_rdd.map(len).sum()
                optimizers_rdd.cleanShuffleDependencies()
                trials_rdd.cleanShuffleDependencies()
            if not n_active:
                break
            sums_rdd = _sum_per_problem(
                blocks.cartesian(trials_rdd).flatMap(evaluate_block), n_problems
            )
            # Both RDDs share a partitioner, so the union merges their corresponding partitions.
            optimizers_rdd = optimizers_rdd.union(sums_rdd).mapPartitions(
                step_optimizers, preservesPartitioning=True
            )
            if pass_no % PASSES_PER_SNAPSHOT == 0:
                with checkpoint_stack.pop_all():
                    path = f"{checkpoint_stack.enter_context(short_lived_folder(spark))}/searches"
                    optimizers_rdd.saveAsPickleFile(path)
                optimizers_rdd.cleanShuffleDependencies()
                optimizers_rdd = sc.pickleFile(literal_path(path), 1).partitionBy(
                    n_problems
                )
        results = optimizers_rdd.mapValues(LbfgsOptimizer.outcome).collectAsMap()
    preconditioner_bc.destroy()
    return [results[problem_id] for problem_id in range(n_problems)]


def sum_on_executors(blocks: RDD, measure: Callable[[Any], tuple]) -> tuple:
    """Sum a tuple of arrays over all blocks, sending only the final total to the driver."""
    [(_, total)] = _sum_per_problem(
        blocks.map(lambda block: (0, measure(block))), 1
    ).collect()
    return total


def _trials(searches: RDD) -> RDD:
    """Return an RDD holding one list of (problem id, trial point) for all active optimizers."""
    active_rdd = searches.filter(lambda entry: not entry[1].is_finished)
    return active_rdd.mapValues(lambda optimizer: optimizer.trial).repartition(1).glom()


def _sum_per_problem(terms: RDD, n_problems: int) -> RDD:
    """Sum each problem's terms within partitions, then tree-reduce them in a deterministic order.

    Partial sums are keyed by ``group_id * n_problems + problem_id``.
    """

    def sum_partition(partition_id: int, entries: Iterable[tuple]) -> Iterable[tuple]:
        return _sum_by_key(
            (partition_id * n_problems + problem_id, term)
            for problem_id, term in entries
        )

    def key_by_parent(entry: tuple) -> tuple:
        group_id, problem_id = divmod(entry[0], n_problems)
        return group_id // GRADIENTS_PER_TASK * n_problems + problem_id, entry

    def sum_in_order(entries: Iterable[tuple]) -> Iterable[tuple]:
        return _sum_by_key(
            (parent_key, term) for parent_key, (_, term) in sorted(entries)
        )

    sums_rdd = terms.mapPartitionsWithIndex(sum_partition)
    n_groups = terms.getNumPartitions()
    while True:
        n_groups = math.ceil(n_groups / GRADIENTS_PER_TASK)
        grouped_rdd = sums_rdd.map(key_by_parent).partitionBy(n_groups * n_problems)
        sums_rdd = grouped_rdd.mapPartitions(sum_in_order, preservesPartitioning=True)
        if n_groups == 1:
            return sums_rdd


def _sum_by_key(
    entries: Iterable[tuple[int, Evaluation]],
) -> Iterable[tuple[int, Evaluation]]:
    sums: dict[int, Evaluation] = {}
    for key, term in entries:
        sums[key] = tuple(map(np.add, sums[key], term)) if key in sums else term
    return sums.items()
