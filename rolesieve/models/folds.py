"""Class sizes, balanced class weights and stratified cross-validation folds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rolesieve.operators.counts import CountField, value_counts
from rolesieve.operators.frames import collect_at_most
from rolesieve.operators.ordering import with_shuffled_row_number

DEFAULT_N_FOLDS = 5
SEED = 42
MAX_CLASSES = 100


def count_rows_per_class(
    df: DataFrame, targets: Sequence[str]
) -> dict[str, dict[str, int]]:
    """Count the rows of each class present in each target column, in alphabetical class order."""
    counts_df = value_counts(df, {target: CountField(target) for target in targets})
    sizes: dict[str, dict[str, int]] = {target: {} for target in targets}
    for target, class_name, size in sorted(
        collect_at_most(counts_df, MAX_CLASSES, "classes")
    ):
        sizes[target][class_name] = size
    return sizes


def resolve_n_folds(
    class_sizes: Mapping[str, int], max_folds: int = DEFAULT_N_FOLDS
) -> int:
    """Cap the fold count at the smallest class size. Cross-validation needs at least 2 folds."""
    return min(max_folds, min(class_sizes.values(), default=0))


def with_stratified_folds(
    df: DataFrame, target: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a randomly assigned ``fold`` from 1 to ``n_folds``, or null if ``n_folds`` is below 2.

    Rows are assigned round-robin without restarting between classes, so fold sizes differ by at
    most one both overall and within each class. Assignment depends only on ids, classes and seed.
    """
    if n_folds < 2:
        return df.withColumn("fold", F.lit(None).cast("int"))
    numbered_df = with_shuffled_row_number(df, "job_id", seed, "fold", strata=[target])
    return numbered_df.withColumn(
        "fold", ((F.col("fold") - 1) % n_folds + 1).cast("int")
    )


def build_training_plan(
    df: DataFrame, targets: Mapping[str, str], max_folds: int = DEFAULT_N_FOLDS
) -> DataFrame:
    """Return the row count, balanced class weight and usable fold count per target and class."""
    counts_df = value_counts(
        df, {name: CountField(column) for name, column in targets.items()}
    )
    window = Window.partitionBy("field")
    n_folds = F.least(F.lit(max_folds), F.min("n").over(window)).cast("int")
    return counts_df.select(
        F.col("field").alias("target"),
        F.col("value").alias("class_name"),
        "n",
        (F.sum("n").over(window) / (F.count("n").over(window) * F.col("n"))).alias(
            "weight"
        ),
        n_folds.alias("n_folds"),
        (n_folds >= 2).alias("can_validate"),
    )
