"""Class-balanced multinomial logistic regression on sparse vectors.

The objective is the sum over rows of ``w * -ln p(class)``, plus half the sum of the squared
coefficients, where ``w`` is ``rows / (classes * rows of that class)``. Intercepts are unpenalized.

MLlib supports this objective, but its solver standardizes every feature to unit variance. With rare
terms it then needs hundreds of passes over the data, repeated for every fold. Here features keep
their scale and all folds share each pass, so a full cross-validation takes a few dozen passes.
Executors cache the rows and sum their gradients by tree reduction. Except on small datasets they
also run the optimizer steps, so only the fitted coefficients reach the driver.

A model's ``weights`` have one row per class: its coefficients, followed by its intercept. At the
optimum these rows sum to 0, so the optimizer uses one row fewer (see ``_helmert_contrasts``).
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rolesieve.functions.expressions import ColumnOrName
from rolesieve.models.cluster_search import minimize_on_executors, sum_on_executors
from rolesieve.models.curvature import compute_principal_components
from rolesieve.models.lbfgs import Evaluation, Preconditioner, minimize_batch
from rolesieve.models.sparse import BandedRows, SparseRows

# A task holds one block at a time.
ROWS_PER_BLOCK = 5_000
# Every task returns a full gradient, which is not worth the overhead for fewer rows than this.
MIN_ROWS_PER_TASK = 1_500
# Every task reports to the driver on every pass, and more rows need more passes. The task count
# therefore scales with cores, and larger datasets get more blocks per task.
TASKS_PER_CORE = 2
TREE_FAN_IN = 32
# Up to this many rows a fit needs few tasks and passes, so running the optimizer steps on the
# driver is faster than scheduling extra tasks.
SMALL_FIT_ROWS = 4 * MIN_ROWS_PER_TASK

# Typical second derivative of a row's loss with respect to its logits. Affects only the pass count.
ROW_CURVATURE = 0.1
# Directions are stored in single precision, which is too coarse for much stronger damping.
MAX_DAMPING = 1_000

# Features are cached in single precision; all sums are accumulated in double precision.
_BLOCK_TYPES = {
    "offsets": np.int32,
    "columns": np.int32,
    "values": np.float32,
    "classes": np.int32,
    "folds": np.int32,
}

log = logging.getLogger(__name__)


class Block(NamedTuple):
    """A batch of examples, stored by row and by column. The last feature is 1, for the intercept."""

    rows: BandedRows
    columns: BandedRows
    classes: np.ndarray
    folds: np.ndarray


def fit_softmax(
    examples: DataFrame,
    n_rows: int,
    n_classes: int,
    width: int,
    n_dense: int = 0,
    held_out: Sequence[int | None] = (None,),
    max_iterations: int = 3_000,
) -> list[np.ndarray]:
    """Fit one model per entry of ``held_out``, excluding that fold, or using all rows for None.

    ``examples`` has ``n_rows`` rows of sparse ``features``, a ``class_index`` and a ``fold``. The
    last ``n_dense`` of the ``width`` features may be on any scale; the others are normalized.
    """
    blocks = _build_cached_blocks(examples, n_rows, width)
    is_small = n_rows <= SMALL_FIT_ROWS
    try:
        compute_stats = partial(
            _compute_block_stats, n_classes, width, n_dense, held_out
        )
        class_sizes, moments = (_sum_over if is_small else sum_on_executors)(
            blocks, compute_stats
        )
        class_weights = class_sizes.sum(axis=1, keepdims=True) / (
            n_classes * class_sizes
        )

        def evaluate_block(points: Mapping[int, np.ndarray], block: Block) -> tuple:
            models = [
                (point, class_weights[i], held_out[i]) for i, point in points.items()
            ]
            return _compute_loss_and_gradient(models, block)

        def evaluate(points: Mapping[int, np.ndarray]) -> list[Evaluation]:
            points_bc = blocks.context.broadcast(points)
            losses, grads = _sum_over(
                blocks, lambda block: evaluate_block(points_bc.value, block)
            )
            points_bc.destroy()
            return list(map(_regularized_objective, points.values(), losses, grads))

        initial_points = [np.zeros((n_classes - 1, width + 1)) for _ in held_out]
        if is_small:
            precondition = _build_preconditioner(moments)
            results = minimize_batch(
                initial_points, evaluate, precondition, max_iterations
            )
        else:
            spark, precondition = examples.sparkSession, _build_damping_preconditioner(
                blocks, moments
            )
            results = minimize_on_executors(
                spark,
                blocks,
                initial_points,
                evaluate_block,
                _regularized_objective,
                precondition,
                max_iterations,
            )
        if any(result.is_exhausted for result in results):
            log.warning("The fit has not converged after %d iterations", max_iterations)
        return [_helmert_contrasts(n_classes).T @ result.point for result in results]
    finally:
        blocks.unpersist()


def probabilities(vector: ColumnOrName, models: Sequence[np.ndarray]) -> Column:
    """Return an array of class probabilities per model. The models must share a feature space."""
    weights_bc = SparkSession.active().sparkContext.broadcast(np.concatenate(models))
    n_classes = [len(weights) for weights in models]
    width = models[0].shape[1] - 1

    @F.arrow_udf("array<array<double>>")
    def predict(vectors: pa.Array) -> pa.Array:
        rows = BandedRows(_with_intercept(SparseRows.from_vectors(vectors, width)))
        model_logits = np.split(
            rows.times(weights_bc.value), np.cumsum(n_classes[:-1], dtype=int)
        )
        probs = np.exp(
            np.concatenate([_log_softmax(logits) for logits in model_logits])
        )
        offsets = np.cumsum([0, *n_classes * len(vectors)])
        model_probs = pa.ListArray.from_arrays(offsets, probs.T.ravel())
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * len(n_classes), model_probs
        )

    return predict(vector)


def _helmert_contrasts(n_classes: int) -> np.ndarray:
    """Return orthonormal Helmert contrasts between classes, which preserve the L2 penalty."""
    contrasts = (np.tri(n_classes, k=-1) - np.diag(np.arange(n_classes)))[1:]
    return contrasts / np.linalg.norm(contrasts, axis=1, keepdims=True)


def _with_intercept(rows: SparseRows) -> SparseRows:
    return rows.followed_by(np.ones((len(rows.offsets) - 1, 1)))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log probabilities from logits with a row per class and a column per example."""
    logits = logits - logits.max(axis=-2, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=-2, keepdims=True))


def _compute_loss_and_gradient(
    models: Sequence[tuple], block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each model's weighted loss and gradient on one block."""
    points = np.array([point for point, _, _ in models])
    row_weights = np.array(
        [[w[block.classes] * (block.folds != fold)] for _, w, fold in models]
    )
    n_classes = points.shape[1] + 1
    contrasts = _helmert_contrasts(n_classes)
    one_hot = np.eye(n_classes)[:, block.classes]
    log_p = _log_softmax(contrasts.T @ block.rows.times(points))
    losses = -(row_weights * one_hot * log_p).sum(axis=(1, 2))
    return losses, block.columns.times(
        contrasts @ (np.exp(log_p) - one_hot) * row_weights
    )


def _regularized_objective(
    point: np.ndarray, loss: float, gradient: np.ndarray
) -> Evaluation:
    """Add the L2 penalty to the summed output of ``_compute_loss_and_gradient``."""
    coefficients = np.pad(point[:, :-1], [(0, 0), (0, 1)])
    return loss + (coefficients**2).sum() / 2, gradient + coefficients


def _compute_block_stats(
    n_classes: int,
    width: int,
    n_dense: int,
    held_out: Sequence[int | None],
    block: Block,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each model's class sizes and the dot products of dense columns with all columns."""
    sizes = [
        np.bincount(block.classes[block.folds != f], minlength=n_classes)
        for f in held_out
    ]
    dense = block.rows.times(np.eye(n_dense + 1, width + 1, width - n_dense))
    return np.array(sizes), block.columns.times(dense)


def _build_preconditioner(moments: np.ndarray) -> Preconditioner:
    """Whiten the dense columns and the intercept, and regress them out of the sparse columns.

    These few columns cause nearly all of the problem's ill-conditioning.
    """
    # The scale factor balances the dense and sparse parts. It affects only the pass count.
    inverse, slopes = _regress_sparse_on_dense(moments * 2 / math.sqrt(moments[-1, -1]))
    return partial(_apply_preconditioner, inverse, slopes, lambda residual: residual)


def _build_damping_preconditioner(blocks: RDD, moments: np.ndarray) -> Preconditioner:
    """Like ``_build_preconditioner``, but also damp the highest-curvature sparse directions."""
    inverse, slopes = _regress_sparse_on_dense(moments * ROW_CURVATURE)
    directions, variances = compute_principal_components(
        blocks.map(lambda block: block.rows), slopes
    )
    if not len(directions):
        return _build_preconditioner(moments)
    curvatures = 1 + ROW_CURVATURE * moments[-1, -1] * variances
    target_curvature = max(curvatures.min(), curvatures.max() / MAX_DAMPING)
    shrinkage = np.maximum(1 - target_curvature / curvatures, 0).astype(np.float32)

    def damp(residual: np.ndarray) -> np.ndarray:
        return (
            residual
            - (residual.astype(np.float32) @ directions.T * shrinkage) @ directions
        )

    return partial(_apply_preconditioner, inverse * target_curvature, slopes, damp)


def _regress_sparse_on_dense(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse of the regularized dense Gram matrix, and the sparse columns' slopes."""
    n_dense = len(moments)
    cross_moments, gram = np.hsplit(moments, [-n_dense])
    inverse = np.linalg.inv(gram + np.diag([1.0] * (n_dense - 1) + [0.0]))
    return inverse, np.einsum("de,es->ds", inverse, cross_moments)


def _apply_preconditioner(
    inverse: np.ndarray, slopes: np.ndarray, damp: Preconditioner, gradient: np.ndarray
) -> np.ndarray:
    sparse_grad, dense_grad = np.hsplit(gradient, [-len(inverse)])
    residual = damp(sparse_grad - np.einsum("cd,ds->cs", dense_grad, slopes))
    return np.hstack(
        [residual, dense_grad @ inverse - np.einsum("cs,ds->cd", residual, slopes)]
    )


def _build_cached_blocks(examples: DataFrame, n_rows: int, width: int) -> RDD:
    """Cache the examples as an RDD of array blocks, which are recomputed if an executor is lost."""

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BLOCK):
                features, *labels = batch.slice(start, ROWS_PER_BLOCK).columns
                arrays = (*SparseRows.from_vectors(features, width)[:3], *labels)
                typed = map(np.asarray, arrays, _BLOCK_TYPES.values())
                yield pa.record_batch(
                    [[array.tobytes()] for array in typed], list(_BLOCK_TYPES)
                )

    def deserialize(record: Row) -> Block:
        *csr_arrays, classes, folds = map(np.frombuffer, record, _BLOCK_TYPES.values())
        rows = _with_intercept(SparseRows(*csr_arrays, width))
        return Block(BandedRows(rows), BandedRows(rows.transposed()), classes, folds)

    schema = ", ".join(f"`{name}` binary" for name in _BLOCK_TYPES)
    max_partitions = (
        TASKS_PER_CORE * examples.sparkSession.sparkContext.defaultParallelism
    )
    coalesced_df = examples.coalesce(
        min(math.ceil(n_rows / MIN_ROWS_PER_TASK), max_partitions)
    )
    blocks_df = coalesced_df.select("features", "class_index", "fold").mapInArrow(
        serialize, schema
    )
    return blocks_df.rdd.map(deserialize).persist(StorageLevel.MEMORY_AND_DISK)


def _sum_over(blocks: RDD, measure: Callable[[Block], tuple]) -> tuple:
    """Sum the arrays ``measure`` returns per block: within partitions, then by tree reduction."""
    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), TREE_FAN_IN)))
    return blocks.map(measure).treeReduce(lambda a, b: tuple(map(np.add, a, b)), depth)
