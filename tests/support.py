"""Helpers for building test data and comparing results."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rolesieve.sources.tables import SCHEMAS

# Disable auto-broadcast joins and AQE partition coalescing so small inputs run like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Stop(Exception):
    """Raised by a test to interrupt a running job."""


def stop(*_args, **_kwargs):
    raise Stop


def make_arrow_table(schema: str, records: Sequence[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from mappings or positional records, filling missing fields with null."""
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(fields, r, strict=False))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(fields))


def table(
    spark: SparkSession, schema: str, records: Sequence[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_tables(directory: Path, tables: Mapping[str, Sequence]) -> str:
    """Write every input table as Parquet, using an empty table for any not provided."""
    directory.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted for deterministic comparison."""
    return _sort_records(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def evaluate_column_function(
    spark: SparkSession, function, values: Sequence, dtype: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    indexed_df = table(spark, f"at int, value {dtype}", list(enumerate(values)))
    return [
        result
        for _, result in sorted(indexed_df.select("at", function("value")).collect())
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match a DuckDB query result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_close(_sort_records(_to_tuples(actual)), _sort_records(_to_tuples(expected)))


def assert_close(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange required by the query plan."""
    exchange_pattern = r"\) Exchange\nInput .*?: (.*)\nArguments: .*ENSURE_REQUIREMENTS"
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(exchange_pattern, get_query_plan(df))
    ]


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(rows(df.selectExpr("spark_partition_id()")))
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def _sort_records(records: list[tuple]) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 7))
        return (0,) if value is None else (1, value)

    return sorted(records, key=lambda record: [sort_key(value) for value in record])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
