"""Integer quantisation of vectors, and a cross join of queries and rows in bounded-size tiles."""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rolesieve.llm.documents import rows_to_batch

LONG_LIMIT = 1 << 63
# Memory budget for each row block and each query batch, measured as an int64 matrix.
TILE_BYTES = 8 << 20


def quantise(
    vectors_df: DataFrame, scale: float = 1024, *passthrough_cols: str
) -> DataFrame:
    """Quantise (``vec_id``, ``embedding``) to ``vec_id`` and ``codes``: ``floor(scale * x)``.

    Drops rows with a null id, a null vector, or a null or non-finite component. Fails if a code
    overflows a long. Other columns are dropped unless listed in ``passthrough_cols``.
    """

    def quantise_component(x: Column) -> Column:
        in_range = (x * scale >= -float(LONG_LIMIT)) & (x * scale < float(LONG_LIMIT))
        error = F.raise_error(
            F.format_string("A code of vector %s overflows a long", "vec_id")
        )
        return F.when(in_range, F.floor(x * scale)).otherwise(error)

    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    valid_df = vectors_df.where(F.col("vec_id").isNotNull() & is_finite)
    codes = F.transform(embedding, quantise_component).alias("codes")
    return valid_df.select(F.col("vec_id").cast("long"), codes, *passthrough_cols)


def code_matrix(
    codes: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: max length)."""
    lengths = pc.list_value_length(codes).to_numpy()
    max_length = lengths.max(initial=width or 0)
    matrix = np.zeros((len(lengths), max_length), dtype=np.int64)
    matrix[np.arange(max_length) < lengths[:, None]] = pc.list_flatten(codes).to_numpy()
    return matrix[:, :width]


def count_tiles(vectors_df: DataFrame, tile_bytes: int) -> int:
    """Return the number of tiles of ``tile_bytes`` needed to hold ``codes`` (at least one)."""
    n_rows, width = vectors_df.agg(F.count("*"), F.max(F.size("codes"))).first()
    return max(min(math.ceil(n_rows * 8 * ((width or 0) + 1) / tile_bytes), n_rows), 1)


def search_blocks(
    blocks: DataFrame,
    n_blocks: int,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], Iterable[tuple]],
    schema: pa.Schema,
    tile_bytes: int,
) -> DataFrame:
    """Apply ``search`` to every pair of numbered ``block`` and query batch, and return all results.

    Batches are the same size as blocks, which minimizes shuffle volume for a given task memory
    budget. Smaller batches are used only when cores would otherwise be idle.
    """
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_batches = max(count_tiles(queries, tile_bytes), math.ceil(n_cores / n_blocks))
    batch_id = F.pmod(F.xxhash64("vec_id", "codes"), F.lit(n_batches))
    query_tiles_df = queries.withColumn("batch", batch_id).withColumn(
        "block", _explode_range(n_blocks)
    )
    block_tiles_df = blocks.withColumn("batch", _explode_range(n_batches))

    def search_tile(block: pa.Table, query_batch: pa.Table) -> pa.Table:
        matches = (
            search(block, query_batch)
            if block.num_rows and query_batch.num_rows
            else ()
        )
        return pa.table(rows_to_batch(matches, schema))

    cogrouped = block_tiles_df.groupBy("block", "batch").cogroup(
        query_tiles_df.groupBy("block", "batch")
    )
    return cogrouped.applyInArrow(search_tile, from_arrow_schema(schema))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
