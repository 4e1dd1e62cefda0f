"""Parsing for DataFrames of small CSV files whose headers may differ."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.csv_text import csv_fields, csv_lines, ends_inside_quotes


def parse_files(files: DataFrame, max_records: int | None = None) -> DataFrame:
    """Replace each file's ``content`` with its parsed ``header`` and ``records``, or an ``error``.

    Errors, in order of precedence, are ``unreadable`` (null content), ``open_quote``, ``no_header``
    and ``extra_fields``. Records with too few fields are accepted. If ``max_records`` is set, only
    that many records are parsed, and malformed data after them is ignored.
    """
    lines = csv_lines("content")
    has_open_quote = ends_inside_quotes("content")
    if max_records is not None:
        lines = F.slice(lines, 1, max_records + 1)
        has_open_quote = (F.size("_rows") <= max_records) & has_open_quote
    rows = F.col("_rows")
    has_extra_fields = F.array_max(F.transform(rows, lambda row: F.size(row))) > F.size(
        F.get(rows, 0)
    )
    error = (
        F.when(F.isnull("content"), "unreadable")
        .when(has_open_quote, "open_quote")
        .when(F.size(rows) == 0, "no_header")
        .when(has_extra_fields, "extra_fields")
    )
    parsed_cols = {"header": F.get(rows, 0), "records": F.slice(rows, 2, F.size(rows))}
    return (
        files.withColumn("_rows", F.transform(lines, csv_fields))
        .withColumn("error", error)
        .withColumns(
            {
                name: F.when(F.isnull("error"), expr)
                for name, expr in parsed_cols.items()
            }
        )
        .drop("content", "_rows")
    )


def explode_records(parsed: DataFrame) -> DataFrame:
    """Return one row per record of each valid file, with its ``fields`` and a 1-based ``row_no``."""
    records = parsed.select("*", F.posexplode("records").alias("row_no", "fields"))
    return records.drop("records").withColumn("row_no", F.col("row_no") + 1)


def get_field_by_name(name: Column | str) -> Column:
    """Return the field under the first header matching ``name``, or null if missing or empty."""
    position = F.array_position("header", F.lit(name)).cast("int")
    return F.nullif(F.get("fields", position - 1), F.lit(""))
