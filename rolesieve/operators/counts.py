"""Frequency counts and table profiling. All counts are partially aggregated before the shuffle."""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rolesieve.functions.expressions import ColumnOrName, as_column, literal
from rolesieve.functions.numbers import percent, sum_if
from rolesieve.functions.text import is_blank
from rolesieve.operators.frames import create_literal_df, union_by_name
from rolesieve.operators.ordering import top_per_group


class CountField(NamedTuple):
    """A column whose values are counted, with an optional row filter."""

    value: ColumnOrName
    where: Column | None = None


def count_rows(
    df: DataFrame, *group_cols: ColumnOrName, weight: str | None = None
) -> DataFrame:
    """Return ``n`` per group: the row count, or the sum of ``weight`` if given."""
    return df.groupBy(*group_cols).agg(
        (F.sum(weight) if weight else F.count("*")).alias("n")
    )


def stack_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, ColumnOrName]]
) -> DataFrame:
    """Expand each input row into one row per spec, a mapping of column names to expressions.

    A spec with a ``where`` entry emits a row only when that condition is true.
    """
    structs = []
    for spec in row_specs:
        columns = [
            as_column(value).alias(name)
            for name, value in spec.items()
            if name != "where"
        ]
        where = spec.get("where")
        structs.append(
            F.struct(*columns) if where is None else F.when(where, F.struct(*columns))
        )
    return df.select(F.inline(F.array_compact(F.array(*structs))))


def value_counts(
    df: DataFrame, fields: Mapping[str, CountField], weight: str | None = None
) -> DataFrame:
    """Return ``field``, ``value`` and ``n`` for several fields in one scan, including nulls."""
    weight_cols = {weight: weight} if weight else {}
    row_specs = [
        {"field": F.lit(name), **field._asdict(), **weight_cols}
        for name, field in fields.items()
    ]
    return count_rows(stack_rows(df, row_specs), "field", "value", weight=weight)


def with_percent(counts: DataFrame) -> DataFrame:
    """Add each value's ``percent`` of its field's total to the output of ``value_counts``."""
    field_totals = F.broadcast(counts.groupBy("field").agg(F.sum("n").alias("_total")))
    joined = counts.join(field_totals, "field")
    return joined.withColumn("percent", percent("n", "_total")).drop("_total")


def top_values(
    df: DataFrame, limits: Mapping[str, int], weight: str | None = None
) -> DataFrame:
    """Rank each column's most frequent non-null values as ``place``, breaking ties by value."""
    counts = value_counts(
        df, {name: CountField(name, F.isnotnull(name)) for name in limits}, weight
    )
    ranked = top_per_group(
        counts, ["field"], [F.desc("n"), "value"], max(limits.values())
    )
    limit = literal(dict(limits), "map<string,int>")[F.col("field")]
    return ranked.filter(F.col("place") <= limit).select("field", "place", "value", "n")


def fill_missing_counts(
    counts: DataFrame, keep_others: bool = False, **axes: Sequence[str]
) -> DataFrame:
    """Return counts for every combination of the given axis values, filling missing ones with 0.

    Counts for other values are dropped unless ``keep_others`` is set.
    """
    schema = ", ".join(f"{name} string" for name in axes)
    grid = create_literal_df(counts.sparkSession, product(*axes.values()), schema)
    # Avoid a join: Spark would infer filters on the axes and push them down into the input plan.
    aggregates = [
        F.max(name).alias(name) for name in counts.columns if name not in axes
    ]
    combined = union_by_name([counts, grid.withColumn("_in_grid", F.lit(True))])
    filled = combined.groupBy(*axes).agg(
        *aggregates, F.bool_or("_in_grid").alias("_in_grid")
    )
    return (
        (filled if keep_others else filled.filter("_in_grid"))
        .drop("_in_grid")
        .fillna(0)
    )


def percent_within(*group_cols: str) -> Column:
    """Return ``n`` as a percentage of its group total, for small tables like a zero-filled grid."""
    return percent("n", F.sum("n").over(Window.partitionBy(*group_cols)))


def audit_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count records, distinct values (including null), duplicates and nulls per key column."""
    n_records = sum_if(F.lit(True))
    return union_by_name(
        count_rows(df, key).agg(
            F.lit(key).alias("key_column"),
            n_records.alias("n_records"),
            F.count("*").alias("n_distinct"),
            (n_records - F.count("*")).alias("n_surplus"),
            sum_if(F.isnull(key)).alias("n_null"),
        )
        for key in keys
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the table's shape and each column's null and blank counts in one scan."""
    positional = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.count_if(
                is_blank(name) if field.dataType == StringType() else F.lit(False)
            ).alias("n_blank"),
        )
        for field, name in zip(df.schema, positional.columns, strict=True)
    ]
    totals = positional.agg(
        F.count("*").alias("n_rows"), F.array(*column_stats).alias("columns")
    )
    return totals.select("n_rows", F.posexplode("columns")).select(
        "col.column_name",
        (F.col("pos") + 1).alias("column_no"),
        F.lit(len(column_stats)).alias("n_columns"),
        "n_rows",
        "col.n_null",
        "col.n_blank",
    )
