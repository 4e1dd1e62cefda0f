"""Helpers for handling varying schemas and for creating and collecting small DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolesieve.functions.expressions import literal, quote_identifier


class MissingColumnError(ValueError):
    """Raised when a required column is missing."""


class TooManyRowsError(ValueError):
    """Raised when a table that must be small, such as a keyword list, exceeds its row limit."""


def ensure_columns(
    df: DataFrame, names: Iterable[str], default: str | None = ""
) -> DataFrame:
    """Add each missing column as a string column set to ``default``."""
    missing = [name for name in names if name not in df.columns]
    return (
        df.withColumns(dict.fromkeys(missing, F.lit(default).cast("string")))
        if missing
        else df
    )


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    existing = set(df.columns)
    return df.selectExpr(
        *(quote_identifier(name) for name in names if name in existing)
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing:
        name = f"_{name}"
    return name


def deduplicate_headers(values: Iterable[str]) -> list[str]:
    """Convert values to column names that are unique ignoring case, as Spark requires."""
    headers: dict[str, str] = {}
    for value in values:
        header = value or "(blank)"
        while header.lower() in headers:
            header += "_"
        headers[header.lower()] = header
    return list(headers.values())


def resolve_columns(
    df: DataFrame,
    aliases: Mapping[str, Sequence[str]],
    defaults: Mapping[str, str] | None = None,
) -> dict[str, Column]:
    """Resolve each field to the first of its aliases present in ``df``.

    Fields are resolved once from the schema, never per row. A field with no matching column falls
    back to its default, or raises ``MissingColumnError`` if it has none.
    """
    resolved = {field: F.lit(default) for field, default in (defaults or {}).items()}
    for field, names in aliases.items():
        if present := [name for name in names if name in df.columns]:
            resolved[field] = F.col(present[0])
    if missing := [field for field in aliases if field not in resolved]:
        expected = "; ".join(
            f"{field} (one of {', '.join(aliases[field])})" for field in missing
        )
        raise MissingColumnError(
            f"No column for {expected}. The table has: {', '.join(df.columns)}"
        )
    return resolved


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    stacked = union_by_name(dfs)
    return stacked.agg(*(F.max(name).alias(name) for name in stacked.columns))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns without evaluating them twice.

    Predicate pushdown moves ``where`` below its input projection, inlining that projection's
    expressions into the filter. This multiplies the cost of keyword matching on long texts.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(1))))).drop(
        "_kept"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be at least 1."""
    return df.withColumn(count_col, F.explode(F.sequence(F.lit(1), count_col))).drop(
        count_col
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a report's fixed grid of classes."""
    names = StructType.fromDDL(schema).names
    records = [dict(zip(names, row, strict=True)) for row in rows]
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(F.inline(literal(records, f"array<struct<{schema}>>")))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising an error instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"More than {limit:,} {description}")
    return rows


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores for heavy text processing, only if it has few splits."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    min_splits = n_cores * 3 / 4
    if min_splits <= n_splits <= 2 * n_cores and len(df.inputFiles()) < min_splits:
        # Parquet row groups are not splittable, so most splits of a large file can be empty.
        n_splits = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(n_cores, key) if n_splits < min_splits else df
