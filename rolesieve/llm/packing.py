"""Sequence packing for instruction data, with joint limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011): fill one sequence
at a time, always choosing the example whose demand vector best aligns with the remaining capacity.
"""

from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rolesieve.llm.tokens import (
    PIECE_SCHEMA,
    Encoder,
    sort_longest_first,
    tokenize_into_pools,
)

_PLACED_PIECE_SCHEMA = pa.schema(
    [*PIECE_SCHEMA, ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, examples and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


def pack_examples(
    docs: DataFrame,
    encoder: Encoder,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    pool_size: int = 8192,
) -> DataFrame:
    """Pack examples into sequences and return one row per piece.

    An example consists of the optional ``prompt_col`` column, ``text`` and the EOS token. Only the
    last two contribute to the loss. An example is split only if it exceeds a limit on its own.
    Each piece has ``doc_id``, ``start``, ``length``, ``loss_tokens``, ``doc_tokens``, ``ids``
    (little-endian 32-bit integers), ``sequence_id`` and ``offset``. Pools of ``pool_size`` pieces
    are packed independently.

    Null text is treated as empty and yields only the EOS token. Ties go to the smaller id.
    Duplicate rows and rows with a null id are packed normally. Other columns are ignored, and
    empty input produces empty output.
    """
    pieces = tokenize_into_pools(
        docs, encoder, limits.tokens, limits.loss_tokens, pool_size, prompt_col
    )
    pack = partial(_pack_pool, capacity=astuple(limits), dtype=encoder.dtype)
    return pieces.groupBy("pool").applyInArrow(
        lambda pool: pack(pool), from_arrow_schema(_PLACED_PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, seq_length: int, pad_id: int = 0
) -> DataFrame:
    """Assemble packed pieces into training sequences padded to ``seq_length``.

    Each row has ``sequence_id``, ``input_ids``, ``loss_mask``, ``doc_ids`` and ``segment_lengths``.
    Expects the output of ``pack_examples``, where offsets are unique within a sequence and no
    sequence exceeds the length limit. Null ids are preserved in ``doc_ids``, other columns are
    ignored, and empty input produces empty output.
    """

    @F.arrow_udf("array<int>")
    def unpack_ids(packed: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(ids.as_py(), "<i4") for ids in packed], pa.list_(pa.int32())
        )

    def build_loss_mask(piece: Column) -> Column:
        prompt_mask = F.array_repeat(
            F.lit(False), (piece.length - piece.loss_tokens).cast("int")
        )
        return F.concat(
            prompt_mask, F.array_repeat(F.lit(True), piece.loss_tokens.cast("int"))
        )

    def pad_column(name: str, pad_value: int | bool) -> Column:
        return F.concat(
            name, F.array_repeat(F.lit(pad_value), seq_length - F.size(name))
        ).alias(name)

    piece = F.struct("offset", "doc_id", "length", "loss_tokens", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    sequences = grouped.select(
        "sequence_id",
        F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.flatten(F.transform("all", build_loss_mask)).alias("loss_mask"),
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.length").alias("segment_lengths"),
    ).withColumn("input_ids", unpack_ids("ids"))
    padded_cols = (pad_column("input_ids", pad_id), pad_column("loss_mask", False))
    return sequences.select("sequence_id", *padded_cols, "doc_ids", "segment_lengths")


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> list[list[int]]:
    """Return each bin's item indices in placement order. ``demands`` has one column per item.

    Each dimension is normalised by its capacity and weighted by its total demand, so the scarcest
    resource has the most influence. Ties go to the earlier item.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError("An item is larger than a bin")
    normalised = demands / capacity[:, None]
    weighted_demands = normalised * (normalised.sum(axis=1) / capacity)[:, None]
    unassigned = np.ones(demands.shape[1], dtype=bool)
    bins = []
    # Empty bins are identical, so the ranking used to pick a bin's first item can be precomputed.
    for first in np.argsort(-(capacity @ weighted_demands), kind="stable"):
        if not unassigned[first]:
            continue
        unassigned[first] = False
        items = [first]
        remaining = capacity - demands[:, first]
        while len(
            candidates := np.flatnonzero(
                unassigned & (demands <= remaining[:, None]).all(axis=0)
            )
        ):
            best = candidates[np.argmax(remaining @ weighted_demands[:, candidates])]
            unassigned[best] = False
            items.append(best)
            remaining -= demands[:, best]
        bins.append(items)
    return bins


def _pack_pool(
    pool: pa.Table, capacity: tuple[int, int, int], dtype: np.dtype
) -> pa.Table:
    pool = sort_longest_first(pool)
    lengths = pool["length"].to_numpy()
    demands = np.stack([lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()])
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    first_id = pool["pool"][0].as_py() << 32
    for sequence_id, items in enumerate(
        pack_bins_by_dot_product(demands, np.array(capacity)), first_id
    ):
        sequence_ids[items] = sequence_id
        offsets[items] = np.cumsum(lengths[items]) - lengths[items]
    uint32_ids = [
        np.frombuffer(ids.as_buffer(), dtype).astype("<u4").tobytes()
        for ids in pool["ids"]
    ]
    metadata = pool.drop_columns(["ids", "pool"]).columns
    return pa.table(
        [*metadata, pa.array(uint32_ids, pa.binary()), sequence_ids, offsets],
        schema=_PLACED_PIECE_SCHEMA,
    )
