"""Approximate distinct counts using a two-level merge of HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rolesieve.functions.expressions import ColumnOrName

# 2**16 registers give a standard error of 0.4%.
SKETCH_BITS = 16
TASK_GROUPS = 1_024


def task_group() -> Column:
    """Return a key for pre-aggregating sketches, so no single task has to merge them all."""
    return (F.spark_partition_id() % TASK_GROUPS).alias("task_group")


def distinct_sketch(column: ColumnOrName, *other_columns: ColumnOrName) -> Column:
    """Aggregate combinations of values into an HLL sketch, skipping rows where ``column`` is null.

    Hashing first also makes the sketch count empty strings, which it would otherwise skip.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column, *other_columns)), SKETCH_BITS
    )


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Aggregate sketches into their union and estimate its distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
