"""Exact top-k search by integer inner product on a bit-sliced index.

Each index block stores one bitmap over its rows for every bit of every dimension. A query sums
shifted bitmaps to compute the bit slices of all scores at once, then selects the top rows by
scanning from the most significant slice down (Rinfret, O'Neil and O'Neil, 2001).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rolesieve.llm.documents import rows_to_batch
from rolesieve.llm.vector_tiles import (
    LONG_LIMIT,
    TILE_BYTES,
    code_matrix,
    search_blocks,
)
from rolesieve.operators.counts import count_rows
from rolesieve.operators.ordering import top_per_group
from rolesieve.sources.scratch import materialize

_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "copies": pa.list_(pa.int64()),
        "lowest": pa.list_(pa.int64()),
        "n_bits": pa.int32(),
        "slices": pa.binary(),
    }
)
# A score that overflows a long is null; ``overflow`` holds its sign so it can still be ranked.
_HIT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "overflow": pa.int8(),
    }
)


def build_index(rows: DataFrame, rows_per_block: int = 32_768) -> DataFrame:
    """Index quantised vectors as one row per block, materialized in the shared folder.

    Duplicate rows are indexed once with their count to avoid skewing block sizes.
    """
    n_blocks = max(math.ceil(rows.count() / rows_per_block), 1)
    block_id = F.pmod(F.xxhash64("vec_id", "codes"), F.lit(n_blocks))
    blocks = (
        count_rows(rows, "vec_id", "codes")
        .withColumn("block", block_id)
        .groupBy("block")
    )
    return materialize(
        blocks.applyInArrow(_index_block, from_arrow_schema(_BLOCK_SCHEMA))
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return the top ``k`` hits per quantised query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each task searches one index block with a query batch of ``tile_bytes`` and returns ``k`` rows
    per query. Rows with the query's own id are excluded, and ties are broken by the smaller id.
    Shorter vectors are zero-padded. Duplicate rows produce duplicate hits, and queries with the
    same id share one ranking. The result is empty if there are no rows or no queries. A score that
    overflows a long raises an error only if it is in the top ``k``.
    """
    n_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    unique_queries = materialize(queries.select("vec_id", "codes").distinct())
    hits = search_blocks(
        index,
        n_blocks,
        unique_queries,
        partial(_search_block, k=k),
        _HIT_SCHEMA,
        tile_bytes,
    )
    order = [F.desc("overflow"), F.desc("score"), "vec_id"]
    top_hits = top_per_group(hits, ["query_id"], order, k, "rank")
    error = F.format_string(
        "The score of vectors %s and %s overflows a long", "query_id", "vec_id"
    )
    score = F.coalesce("score", F.raise_error(error)).alias("score")
    return top_hits.select("query_id", "rank", "vec_id", score)


@dataclass(frozen=True)
class SlicedBlock:
    """An index block with rows sorted by id.

    ``slices[d, b]`` is the bitmap of bit ``b`` of ``code[d] - lowest[d]``.
    """

    ids: np.ndarray
    lowest: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, codes: np.ndarray) -> "SlicedBlock":
        order = np.argsort(ids, kind="stable")
        min_codes = codes.min(axis=0)
        # The difference of two longs may need all 64 bits.
        offsets = np.ascontiguousarray((codes[order] - min_codes).T).view(np.uint64)
        n_bits = max(int(offsets.max(initial=0)).bit_length(), 1)
        slices = np.stack(
            [_pack_bitmaps(offsets & (1 << bit) != 0) for bit in range(n_bits)], axis=1
        )
        return cls(ids[order], min_codes, slices)

    def top(self, query: np.ndarray, k: int, without_id: int) -> list[tuple[int, int]]:
        """Return the indices and scores of the top ``k`` rows, in no particular order."""
        score_slices, bias = self._score_slices(query)
        tied = _pack_bitmaps(self.ids != without_id)
        selected = np.zeros_like(tied)
        for bitmap in score_slices[::-1]:
            candidates = selected | tied & bitmap
            if int.from_bytes(candidates.tobytes(), "little").bit_count() > k:
                tied &= bitmap
            else:
                selected, tied = candidates, tied & ~bitmap
        # Rows at the top-k cutoff have equal scores, so break ties by id.
        row_indices = np.concatenate(
            [_bitmap_to_indices(selected), _bitmap_to_indices(tied)]
        )[:k]
        bits = score_slices.view(np.uint8)[:, row_indices // 8] >> (row_indices % 8) & 1
        packed_scores = np.packbits(bits.T, axis=1, bitorder="little")
        scores = (
            int.from_bytes(packed.tobytes(), "little") + bias
            for packed in packed_scores
        )
        return list(zip(row_indices.tolist(), scores, strict=True))

    def _score_slices(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the score bit slices, least significant first, and the bias to add to each score.

        Negative weights use the bitwise complement of their dimension to avoid subtraction.
        """
        n_dims, n_bits, n_words = self.slices.shape
        query = query[:n_dims]
        weights = np.abs(query)
        shifts = np.arange(int(weights.view(np.uint64).max(initial=0)).bit_length())
        dims, shifts = np.nonzero(weights[:, None] >> shifts & 1)
        sign_masks = np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None]

        score_slices = []
        carries = np.empty((0, n_words), dtype=np.uint64)
        while len(score_slices) < n_bits + shifts.max(initial=0) or len(carries):
            bits = len(score_slices) - shifts
            in_range = (bits >= 0) & (bits < n_bits)
            terms = (
                self.slices[dims[in_range], bits[in_range]] ^ sign_masks[dims[in_range]]
            )
            sum_bitmap, carries = _sum_bitmaps(np.concatenate([terms, carries]))
            score_slices.append(sum_bitmap)
        pairs = zip(query.tolist(), self.lowest.tolist())
        all_ones = (1 << n_bits) - 1
        return np.stack(score_slices), sum(
            q * (low + all_ones if q < 0 else low) for q, low in pairs
        )


def _sum_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum equal-weight bitmaps with a carry-save adder tree; return the sum and carry bitmaps."""
    carries = [bitmaps[:0]]
    while n_adders := len(bitmaps) // 3:
        a = bitmaps[:n_adders]
        b = bitmaps[n_adders : 2 * n_adders]
        c = bitmaps[2 * n_adders : 3 * n_adders]
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & c)
        c ^= partial_sum
        bitmaps = bitmaps[2 * n_adders :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), np.concatenate(carries)


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    packed = np.packbits(flags, axis=-1, bitorder="little")
    words = np.zeros(
        (*packed.shape[:-1], math.ceil(packed.shape[-1] / 8)), dtype=np.uint64
    )
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    block = SlicedBlock.of(rows["vec_id"].to_numpy(), code_matrix(rows["codes"]))
    member_fields = rows["block"][0].as_py(), block.ids, rows["n"].to_numpy()
    slice_fields = block.lowest, block.slices.shape[1], block.slices.tobytes()
    return pa.table(rows_to_batch([(*member_fields, *slice_fields)], _BLOCK_SCHEMA))


def _search_block(stored: pa.Table, queries: pa.Table, k: int) -> Iterator[tuple]:
    ids, counts, min_codes = (
        stored[name][0].values.to_numpy() for name in _BLOCK_SCHEMA.names[1:4]
    )
    shape = (len(min_codes), stored["n_bits"][0].as_py(), math.ceil(len(ids) / 64))
    slices = np.frombuffer(stored["slices"][0].as_py(), np.uint64).reshape(shape)
    block = SlicedBlock(ids, min_codes, slices)
    for query_id, query in zip(
        queries["vec_id"].to_pylist(), code_matrix(queries["codes"])
    ):
        for row_index, score in block.top(query, k, query_id):
            overflow = (score >= LONG_LIMIT) - (score < -LONG_LIMIT)
            hit = query_id, ids[row_index], None if overflow else score, overflow
            yield from [hit] * min(counts[row_index], k)
