"""Read and write large CSV tables while preserving multi-line text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from rolesieve.functions.csv_text import BYTE_ORDER_MARK
from rolesieve.sources.storage import literal_path

# RFC 4180: a header row, quotes escaped by doubling, and whitespace preserved in values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_exact_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files whose headers must match ``schema``, such as the output of ``write_csv``.

    Each task validates the header as it opens a file, at no extra cost, and fails with the file
    name on a mismatch. Use ``csv_parts.read_csv`` to align files whose headers may differ.
    """
    reader = spark.read.options(multiLine=True, enforceSchema=False, **CSV_OPTIONS)
    return reader.csv(literal_path(path), schema=schema)


def write_csv(
    df: DataFrame,
    path: str,
    byte_order_mark: bool = False,
    partition_by: Sequence[str] = (),
    append: bool = False,
) -> None:
    """Write UTF-8 CSV files with headers to a new folder, or ``append`` to an existing one.

    Set ``byte_order_mark`` for spreadsheet compatibility.
    """
    if byte_order_mark:
        first_column, *other_columns = df.columns
        df = df.toDF(BYTE_ORDER_MARK + first_column, *other_columns)
    writer = df.write.mode("append" if append else "error").partitionBy(*partition_by)
    writer.options(lineSep="\n", **CSV_OPTIONS).csv(path)


def try_parse_as(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null on failure. Integers may end in ``.0``."""
    if isinstance(data_type, IntegralType):
        text = F.regexp_replace(text, r"\.0+\z", "")
    return text.try_cast(data_type)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast columns to their ``schema`` types and add missing ones as null, keeping extra columns.

    Values that cannot be cast become null.
    """
    actual_fields = {field.name: field for field in df.schema}
    casts = {
        field.name: _cast_column(actual_fields.get(field.name), field)
        for field in StructType.fromDDL(schema)
        if field.name not in actual_fields
        or actual_fields[field.name].dataType != field.dataType
    }
    return df.withColumns(casts) if casts else df


def _cast_column(source_field: StructField | None, target_field: StructField) -> Column:
    if source_field is None:
        return F.lit(None).cast(target_field.dataType)
    if source_field.dataType == StringType():
        return try_parse_as(F.col(source_field.name), target_field.dataType)
    return F.col(source_field.name).try_cast(target_field.dataType)
