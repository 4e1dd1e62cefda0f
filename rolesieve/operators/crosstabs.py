"""Zero-filled crosstabs with margins, in long form or pivoted for spreadsheets."""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.expressions import ColumnOrName, literal
from rolesieve.functions.text import or_empty
from rolesieve.operators.counts import count_rows, stack_rows
from rolesieve.operators.frames import (
    create_literal_df,
    deduplicate_headers,
    union_by_name,
)
from rolesieve.session import get_shuffle_partitions
from rolesieve.sources.scratch import materialize_with_metric

MARGIN = "All"

# The grid is zero-filled in tiles with roughly this many values per axis.
TILE_SIDE = 512
# Spreadsheets allow 16,384 columns; two are reserved for the row labels and the margin.
VALUES_PER_SHEET = 16_382

_NAME = "crosstab"
_ROW = "row_value"
_COLUMN = "column_value"
_TILE_KEYS = (_NAME, "_row_band", "_column_band", "_task")


class Crosstab(NamedTuple):
    """Two string columns to cross-tabulate, with an optional row filter."""

    row: ColumnOrName
    column: ColumnOrName
    where: Column | None = None


def crosstabs(df: DataFrame, specs: Mapping[str, Crosstab]) -> DataFrame:
    """Compute several long-form crosstabs in one scan, treating null as the empty string.

    Each has a ``cell`` for every combination of observed row and column values, a ``row_total`` and
    a ``column_total`` per value, and one ``total``. Both axes may have any cardinality. Only observed
    pairs are shuffled; zero cells are generated last, in tiles distributed across tasks.
    """
    row_specs = [
        {
            _NAME: F.lit(name),
            _ROW: or_empty(row),
            _COLUMN: or_empty(column),
            "where": where,
        }
        for name, (row, column, where) in specs.items()
    ]
    shapes = F.array(
        *(
            F.array(
                _approx_axis_cardinality(name, _ROW),
                _approx_axis_cardinality(name, _COLUMN),
            )
            for name in specs
        )
    )
    counts = count_rows(stack_rows(df, row_specs), _NAME, _ROW, _COLUMN)
    cells, shapes = materialize_with_metric(counts, shapes)
    grid = union_by_name(
        [cells, _build_zero_cells(cells, dict(zip(specs, shapes, strict=True)))]
    )
    return _compute_margins(cells, specs).unionByName(
        grid.withColumn("kind", F.lit("cell"))
    )


def pivot_to_sheets(
    long_form: DataFrame,
    name: str,
    row_header: str,
    values_per_sheet: int = VALUES_PER_SHEET,
) -> Iterator[DataFrame]:
    """Pivot one materialized crosstab to a column per value, sorted, with the margins last.

    Columns that do not fit on one sheet overflow to the next. Every sheet has all rows and their
    full totals. Column names are collected to the driver one sheet at a time.
    """
    crosstab = long_form.filter(F.col(_NAME) == name)
    remaining = crosstab.filter(F.col("kind") == "column_total").select(_COLUMN)
    while True:
        values = [
            value for (value,) in remaining.orderBy(_COLUMN).take(values_per_sheet + 1)
        ]
        yield _pivot_sheet(crosstab, row_header, values[:values_per_sheet])
        if len(values) <= values_per_sheet:
            return
        remaining = remaining.filter(F.col(_COLUMN) >= values[-1])


def _approx_axis_cardinality(name: str, axis: str) -> Column:
    return F.approx_count_distinct(F.when(F.col(_NAME) == name, F.col(axis)), rsd=0.2)


def _compute_margins(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    margin_labels = {_ROW: F.lit(MARGIN), _COLUMN: F.lit(MARGIN)}
    grouping_sets = {
        "row_total": {_ROW: _ROW},
        "column_total": {_COLUMN: _COLUMN},
        "total": {},
    }
    row_specs = [
        {_NAME: _NAME, "kind": F.lit(kind), **margin_labels, **axes, "n": "n"}
        for kind, axes in grouping_sets.items()
    ]
    stacked = stack_rows(cells, row_specs)
    zero_totals = [(name, "total", MARGIN, MARGIN, 0) for name in names]
    totals = create_literal_df(
        cells.sparkSession, zero_totals, ", ".join(map(" ".join, stacked.dtypes))
    )
    return count_rows(stacked.union(totals), _NAME, "kind", _ROW, _COLUMN, weight="n")


def _build_zero_cells(
    cells: DataFrame, shapes: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Generate a cell with ``n`` = 0 for each unobserved pair of row and column values."""
    n_bands = {
        name: [size // TILE_SIDE + 1 for size in shape]
        for name, shape in shapes.items()
    }
    band_counts = literal(n_bands, "map<string,array<long>>")[F.col(_NAME)]
    # A tile emits far more rows than it reads, so assign tiles round-robin rather than by size.
    n_tasks = min(
        max(map(math.prod, n_bands.values())),
        get_shuffle_partitions(cells.sparkSession),
    )
    task_id = (F.col("_row_band") * band_counts[1] + F.col("_column_band")) % n_tasks

    def assign_tiles(df: DataFrame) -> DataFrame:
        """Hash rows to tiles by their axis values, replicating them along any missing axis."""
        for index, (axis, band) in enumerate(
            [(_ROW, "_row_band"), (_COLUMN, "_column_band")]
        ):
            all_bands = F.explode(F.sequence(F.lit(0), band_counts[index] - 1))
            hashed_band = F.pmod(F.xxhash64(axis), band_counts[index])
            df = df.withColumn(band, hashed_band if axis in df.columns else all_bands)
        return df.withColumn("_task", task_id.cast("int"))

    rows, columns = (
        assign_tiles(cells.select(_NAME, axis).distinct()) for axis in (_ROW, _COLUMN)
    )
    rows = union_by_name([rows, assign_tiles(cells)])
    observed = rows.repartitionById(n_tasks, "_task").groupBy(*_TILE_KEYS, _ROW)
    expected = columns.repartitionById(n_tasks, "_task").groupBy(*_TILE_KEYS)
    missing = F.explode(F.array_except("_offered", "_met")).alias(_COLUMN)
    return (
        observed.agg(F.collect_list(_COLUMN).alias("_met"))
        .join(
            expected.agg(F.collect_list(_COLUMN).alias("_offered")).hint("merge"),
            list(_TILE_KEYS),
        )
        .select(_NAME, _ROW, missing, F.lit(0).cast("long").alias("n"))
    )


def _pivot_sheet(
    crosstab: DataFrame, row_header: str, values: Sequence[str]
) -> DataFrame:
    is_margin_row = F.col("kind").isin("column_total", "total").alias("is_last")
    is_margin_column = F.col("kind").isin("row_total", "total")
    if values:
        crosstab = crosstab.filter(
            is_margin_column | F.col(_COLUMN).between(values[0], values[-1])
        )
    sorted_cells = F.sort_array(
        F.collect_list(F.struct(is_margin_column, _COLUMN, "n"))
    )
    rows = crosstab.groupBy(is_margin_row, _ROW).agg(sorted_cells["n"].alias("counts"))
    count_exprs = [f"counts[{index}]" for index in range(len(values) + 1)]
    pivoted = rows.orderBy("is_last", _ROW).selectExpr(_ROW, *count_exprs)
    label_header, margin_header, *value_headers = deduplicate_headers(
        [row_header, MARGIN, *values]
    )
    return pivoted.toDF(label_header, *value_headers, margin_header)
