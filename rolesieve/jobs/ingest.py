"""Ingestion jobs that load CSV part files into typed Parquet tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolesieve.functions.expressions import quote_identifier
from rolesieve.functions.numbers import whole_number
from rolesieve.operators.counts import count_rows
from rolesieve.session import run_concurrently
from rolesieve.sources.csv_parts import MISFITS, SOURCE_FILE, CsvParts, Parsers
from rolesieve.sources.outputs import Output, OutputVersion
from rolesieve.sources.tables import SCHEMAS

# Epoch milliseconds, which the scraper writes as strings.
LISTING_TIMES = ("original_listed_time", "listed_time")

log = logging.getLogger(__name__)


def ingest_table(
    path: str, schema: str, output: Output, parsers: Parsers | None = None
) -> OutputVersion:
    """Publish the CSV part files under ``path`` as the Parquet ``table``, with two audit tables.

    The table contains all declared columns, each row's source file, and the raw values that failed
    to parse. ``files`` lists each file's row count and its missing and undeclared columns.
    ``columns`` counts the valid and invalid values per column. Invalid values never fail the load.
    The CSV is parsed once; both audits are computed from the written table.
    """
    declared_schema = StructType.fromDDL(schema)
    parts = CsvParts(output.spark, path)
    with output.publish() as version:
        table = version.write_parquet("table", parts.read(declared_schema, parsers))
        file_audit = build_file_audit(parts.layouts(declared_schema.names), table)
        file_stats, column_stats = run_concurrently(
            output.spark,
            lambda: version.write_parquet("files", file_audit),
            lambda: version.write_parquet("columns", build_column_audit(table)),
        )
        totals = file_stats.agg(
            F.count("*").alias("n_files"),
            F.count_if(F.array_size("absent") > 0).alias("n_files_with_absent"),
            F.count_if(F.array_size("undeclared") > 0).alias("n_files_with_undeclared"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        )
        invalid_counts = dict(
            column_stats.select("column_name", "n_misfits")
            .filter("n_misfits > 0")
            .collect()
        )
        version.report.update(totals.first().asDict(), misfits=invalid_counts)
    if invalid_counts:
        log.warning("Values in %s did not fit their type: %s", path, invalid_counts)
    return version


def ingest_postings(path: str, output: Output) -> OutputVersion:
    """Ingest scraped postings with ``ingest_table``, parsing listing times as ``bigint``."""
    schema = StructType.fromDDL(SCHEMAS["postings"])
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    column_types |= dict.fromkeys(LISTING_TIMES, "bigint")
    schema_ddl = ", ".join(map(" ".join, column_types.items()))
    return ingest_table(
        path, schema_ddl, output, dict.fromkeys(LISTING_TIMES, whole_number)
    )


def build_file_audit(layouts: DataFrame, table: DataFrame) -> DataFrame:
    """Join per-file row counts to the output of ``CsvParts.layouts``."""
    row_counts = count_rows(table, SOURCE_FILE).withColumnRenamed("n", "n_rows")
    file_audit = layouts.join(row_counts, SOURCE_FILE, "left").fillna({"n_rows": 0})
    return file_audit.withColumnRenamed(SOURCE_FILE, "file_path")


def summarize_layouts(file_audit: DataFrame) -> DataFrame:
    """Aggregate ``build_file_audit`` output by header, with arrays as comma-separated strings."""
    group_cols = (
        F.array_join(name, ",").alias(name)
        for name in ("header", "absent", "undeclared")
    )
    return file_audit.groupBy(*group_cols).agg(
        F.count("*").alias("n_files"), F.sum("n_rows").alias("n_rows")
    )


def build_column_audit(table: DataFrame) -> DataFrame:
    """Count valid, empty and invalid values per column of the ``CsvParts.read`` output.

    ``first_misfit`` is the lexicographically smallest invalid value.
    """
    column_stats = []
    for field in table.drop(SOURCE_FILE, MISFITS).schema:
        invalid_value = F.try_element_at(MISFITS, F.lit(field.name))
        n_values = F.count(quote_identifier(field.name))
        n_invalid = F.count(invalid_value)
        stats = F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            n_values.alias("n_values"),
            (F.count("*") - n_values - n_invalid).alias("n_empty"),
            n_invalid.alias("n_misfits"),
            F.min(invalid_value).alias("first_misfit"),
        )
        column_stats.append(stats)
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
