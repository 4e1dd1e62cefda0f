"""Shared helpers for document operators: input columns and size-limited Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolesieve.functions.arrow_text import sanitize_text

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long")


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return sanitize_text(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a null-filled ``text`` to avoid conflicts with other columns."""
    return docs.select(doc_id().alias("doc_id"), text_or_empty().alias("text"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With documents, each task would hold several copies of a
    64 MB batch. Call this from entry points only; operators never modify the session config.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes`` of string data to limit task memory.

    Rows are never split, so a slice can exceed the limit by one row. Workers are reused across
    tasks, so unused memory is released to the OS after each batch.
    """
    for batch in batches:
        row_bytes = np.full(batch.num_rows, 64, dtype=np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(row_bytes) - row_bytes) // max_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a possibly empty iterable of rows to an Arrow batch."""
    columns = list(zip(*rows, strict=True)) or [[] for _ in schema]
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def rows_of(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over the rows of an Arrow batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)
