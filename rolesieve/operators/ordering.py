"""Order-dependent operators that avoid loading a whole group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolesieve.functions.expressions import ColumnOrName
from rolesieve.session import get_shuffle_partitions
from rolesieve.sources.scratch import materialize

BUCKETS_PER_PARTITION = 16
MERGE_FAN_IN = 256


def deduplicate_keep_last(
    df: DataFrame, key: str, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the last row per key and add any named aggregates. Null keys form one group.

    Partial aggregation reduces each task's rows to one per key before the shuffle.
    """
    row_cols = [name for name in df.columns if name not in aggregates]
    last_row = F.max_by(F.struct(*row_cols), F.struct(*order_by)).alias("_last")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.groupBy(key).agg(last_row, *agg_exprs).select("_last.*", *aggregates)


def top_k_rows(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of a table with a unique key, for ``k`` in the tens of thousands.

    A plain sort and limit sends ``k`` rows from every partition to one task. When there are many
    partitions, an intermediate stage merges them first.
    """
    if get_shuffle_partitions(df.sparkSession) > MERGE_FAN_IN:
        # The low 33 bits of this ID are the row index within the partition.
        index_in_partition = F.monotonically_increasing_id() % 2**33
        local_top_k = df.sortWithinPartitions(*order_by).filter(index_in_partition < k)
        df = local_top_k.repartition(MERGE_FAN_IN, key)
    return df.orderBy(*order_by).limit(k)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark applies the limit in each task before the shuffle, for any ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Larger values use ``with_row_number``.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return df.withColumn(name, row_number).filter(F.col(name) <= k)
    top_rows = with_row_number(df, group_cols, order_by, name).filter(F.col(name) <= k)
    return top_rows.withColumn(name, F.col(name).cast("int"))


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
) -> DataFrame:
    """Add a ``row_number`` within each of a few potentially very large groups.

    Rows are range-partitioned and materialized so that each range can be counted and numbered by
    a separate task.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by)
    bucket = F.struct(*group_cols, F.spark_partition_id().alias("range"))
    return _number_by_bucket(
        materialize(partitioned.withColumn("_bucket", bucket)),
        group_cols,
        order_by,
        name,
    )


def with_shuffled_row_number(
    df: DataFrame, key: str, seed: int, name: str, strata: Sequence[str] = ()
) -> DataFrame:
    """Number all rows from 1, ordered by stratum and then by a seeded hash of a unique key.

    The numbers depend only on the keys, the strata and the seed. The input is read twice.
    """
    bucket_bits = (
        get_shuffle_partitions(df.sparkSession) * BUCKETS_PER_PARTITION
    ).bit_length()
    key_hash = F.xxhash64(F.lit(seed), key)
    bucket = F.struct(*strata, F.shiftright(key_hash, 64 - bucket_bits).alias("range"))
    return _number_by_bucket(
        df.withColumn("_bucket", bucket), (), [key_hash, key], name
    )


def _number_by_bucket(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
) -> DataFrame:
    """Number rows within each ``_bucket``, offset by the sizes of the group's preceding buckets."""
    bucket_sizes = df.groupBy("_bucket").count()
    cumulative_window = Window.partitionBy(
        *(f"_bucket.{group}" for group in group_cols)
    ).orderBy("_bucket")
    offset = F.sum("count").over(cumulative_window) - F.col("count")
    local_row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*order_by)
    )
    return (
        df.withColumn(name, local_row_number)
        .join(bucket_sizes.select("_bucket", offset.alias("_offset")), "_bucket")
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_bucket", "_offset")
    )


def summarize_value_history(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Return each key's ``first`` and ``last`` value, ``n_rows``, and ``n_changes`` between rows.

    A key's rows are summarized per range partition, and the summaries are then merged in order.
    """
    rows = df.select(key, F.struct(*order_by).alias("_at"), value.alias("first"))
    summaries = rows.repartitionByRange(key, "_at").withColumns(
        {
            "_range": F.spark_partition_id(),
            "last": F.col("first"),
            "n_rows": F.lit(1),
            "n_changes": F.lit(0),
        }
    )
    return _merge_range_summaries(
        _merge_range_summaries(summaries, [key, "_range"], "_at"), [key], "_range"
    )


def _merge_range_summaries(
    summaries: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_col)
    has_previous = F.row_number().over(window) > 1
    changed = has_previous & ~F.lag("last").over(window).eqNullSafe(F.col("first"))
    return (
        summaries.withColumn("_changed", changed)
        .groupBy(*keys)
        .agg(
            F.min_by("first", order_col).alias("first"),
            F.max_by("last", order_col).alias("last"),
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_changes") + F.count_if("_changed")).alias("n_changes"),
        )
    )
