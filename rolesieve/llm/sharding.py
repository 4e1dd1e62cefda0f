"""Deterministic shuffling of rows into shards.

Rows are numbered in key order, and a Feistel network permutes the row numbers. Given the row count
and seed, a row number can be mapped to its shuffled position and back without reading any data.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolesieve.llm.hashing import mix_bits
from rolesieve.operators.frames import create_literal_df, unique_column_name
from rolesieve.sources.scratch import materialize

ROUNDS = 6

# monotonically_increasing_id() stores the row offset in these low bits, and the partition id above.
_ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers from 0 to ``size - 1``.

    The network's domain is rounded up to a power of four. Out-of-range results are permuted again
    (cycle walking), which takes fewer than four steps on average and always terminates.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._encrypt)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each shuffled position."""
        return self._walk(positions, self._decrypt)

    def _walk(
        self, numbers: np.ndarray, step: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(numbers, dtype=np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = step(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        half_bits, mask = self._half()
        left, right = values >> half_bits, values & mask
        for key in self._keys():
            left, right = right, left ^ mix_bits(right ^ key) & mask
        return left << half_bits | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        half_bits, mask = self._half()
        left, right = values >> half_bits, values & mask
        for key in self._keys()[::-1]:
            left, right = right ^ mix_bits(left ^ key) & mask, left
        return left << half_bits | right

    def _half(self) -> tuple[np.uint64, np.uint64]:
        bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        return np.uint64(bits), np.uint64((1 << bits) - 1)

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * ROUNDS), "<u8"
        )


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``row_number`` (in key order), ``shard`` and ``slot`` (position within the shard).

    All three are zero-based and contiguous, and shard sizes differ by at most one row. The result
    depends on the data and seed, not on the partitioning. Null keys sort first. Rows with duplicate
    keys, including exact duplicates, each get their own slot. Existing columns with these names are
    overwritten and all others are preserved. Empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    input_df = df.drop("row_number", "shard", "slot")
    temp_col = unique_column_name(df, "key")
    n_rows, n_keys = input_df.agg(F.count("*"), F.count_distinct(key)).first()
    if n_rows == n_keys:
        keys_df = _add_row_numbers(
            input_df.select(F.col(key).alias(temp_col)), temp_col
        )
        numbered_df = input_df.join(keys_df, F.col(key) == F.col(temp_col)).drop(
            temp_col
        )
    else:
        # Exact duplicates are interchangeable, so breaking ties by partition id is deterministic.
        tiebreaker = F.struct(
            F.xxhash64(F.to_json(F.struct("*"))), F.spark_partition_id()
        )
        numbered_df = _add_row_numbers(
            input_df.withColumn(temp_col, tiebreaker), key, temp_col
        ).drop(temp_col)

    permutation = FeistelPermutation(n_rows, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return numbered_df.withColumn("shard", permute("row_number")).withColumns(
        {
            "shard": (F.col("shard") % n_shards).cast("int"),
            "slot": F.expr(f"shard div {n_shards}"),
        }
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with file names in slot order.

    Multiple tasks write each shard, so the shard count does not limit parallelism. All rows and
    columns are written unchanged, including nulls and duplicates. Empty shards get no directory.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _add_row_numbers(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add a global ``row_number`` using sorted, materialized range partitions and their offsets."""
    partition_col = unique_column_name(df, "part")
    offset_col = unique_column_name(df, "shift")
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = materialize(
        sorted_df.withColumn("row_number", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn(
        partition_col, F.shiftright("row_number", _ROW_OFFSET_BITS)
    )
    sizes = sorted(indexed_df.groupBy(partition_col).count().collect())
    starts = accumulate((n_rows for _, n_rows in sizes), initial=0)
    offsets = [
        (pid, start - (pid << _ROW_OFFSET_BITS))
        for (pid, _), start in zip(sizes, starts)
    ]
    offsets_df = create_literal_df(
        df.sparkSession, offsets, f"{partition_col} long, {offset_col} long"
    )
    joined_df = indexed_df.join(F.broadcast(offsets_df), partition_col)
    return joined_df.withColumn(
        "row_number", F.col("row_number") + F.col(offset_col)
    ).drop(partition_col, offset_col)
