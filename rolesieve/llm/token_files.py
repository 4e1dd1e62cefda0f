"""Binary training files, packed with best-fit decreasing (Ding et al., 2024).

Each shard has two files. ``NAME.ids.npy`` is the padded token id matrix and can be memory-mapped.
``NAME.index.npz`` holds ``position_ids``, a matrix that resets to 0 at each segment, and these
per-segment arrays in row order: ``doc_ids``, ``starts`` (offsets within the document) and
``cu_seqlens`` (cumulative lengths within the row). ``row_splits`` gives each row's segment range.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rolesieve.llm.documents import rows_to_batch
from rolesieve.llm.tokens import Encoder, sort_longest_first, tokenize_into_pools
from rolesieve.session import get_shuffle_partitions
from rolesieve.sources.folders import open_folder, write_atomically
from rolesieve.sources.storage import HadoopPath, read_parquet

MANIFEST_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "n_sequences": pa.int64(),
        "n_segments": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "row": pa.int32(),
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int64()),
    }
)
_IDS_PER_BATCH = 1 << 19


class CapacityTree:
    """A segment tree that indexes open bins by remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so finding the best fit takes
    one root-to-leaf traversal.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size``, if any, and return its id and remaining capacity."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < size)
        remaining = node - self._first_leaf
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._first_leaf + remaining
        self._most_room[node] = value
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items, largest first, into the best-fitting bin and return the item indices per bin."""
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"Every size must be from 1 to {capacity}")
    tree, bins = CapacityTree(capacity), []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_id, remaining = tree.take_tightest(sizes[item]) or (len(bins), capacity)
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        tree.put(bin_id, remaining - sizes[item])
    return bins


def write_token_shards(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    seq_len: int = 2048,
    pool_size: int = 8192,
) -> DataFrame:
    """Tokenize and pack all documents into a new directory, and return its manifest.

    Only documents longer than ``seq_len`` are split, and no tokens are dropped. Sequences are
    padded with the EOS token. Each pool of pieces becomes one shard. Task retries are idempotent,
    and the manifest is written last, so its presence marks the output as complete.

    A null or empty text produces only the EOS token, and ties are broken by ascending ``doc_id``.
    Duplicate rows and rows with a null id are written normally; ``has_id`` in the index identifies
    the latter. Other columns are ignored. Empty input gives an empty manifest.
    """
    output_dir = HadoopPath(docs.sparkSession, path)
    if next(output_dir.child_names(), None) is not None:
        raise FileExistsError(f"{path} is not empty")
    output_dir.create_folder()
    uri = output_dir.uri
    dtype = encoder.dtype
    pad_id = encoder.end_id
    pools = tokenize_into_pools(docs, encoder, seq_len, seq_len, pool_size).groupBy(
        "pool"
    )
    manifest_df = pools.applyInArrow(
        lambda pool: _write_shard(pool, uri, seq_len, dtype, pad_id),
        from_arrow_schema(MANIFEST_SCHEMA),
    )
    manifest_df.write.parquet(f"{path}/manifest")
    return read_manifest(docs.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each shard's name, ``n_sequences``, ``n_segments`` and unpadded ``n_tokens``."""
    return read_parquet(
        spark, f"{path}/manifest", schema=from_arrow_schema(MANIFEST_SCHEMA)
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per packed sequence. ``cu_seqlens`` starts at 0, as attention kernels expect."""
    uri = HadoopPath(spark, path).uri
    manifest_df = read_manifest(spark, path).repartitionByRange(
        get_shuffle_partitions(spark), "shard"
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(
            batch["shard"].to_pylist() for batch in batches
        ):
            yield from _read_shard(uri, name)

    return manifest_df.mapInArrow(read_partition, from_arrow_schema(SEQUENCE_SCHEMA))


def _write_shard(
    pool: pa.Table, uri: str, seq_len: int, dtype: np.dtype, pad_id: int
) -> pa.Table:
    pool = sort_longest_first(pool)
    lengths = pool["length"].to_pylist()
    pieces = pool["ids"]
    bins = best_fit_decreasing(lengths, seq_len)

    ids = np.full((len(bins), seq_len), pad_id, dtype=dtype)
    positions = np.zeros(ids.shape, dtype=np.min_scalar_type(seq_len))
    cu_seqlens = []
    for row, items in enumerate(bins):
        end = 0
        for item in items:
            start, end = end, end + lengths[item]
            ids[row, start:end] = np.frombuffer(pieces[item].as_buffer(), dtype)
            positions[row, start:end] = np.arange(end - start)
            cu_seqlens.append(end)

    segments = pool.select(["doc_id", "start"]).take(list(chain.from_iterable(bins)))
    ids_buffer = io.BytesIO()
    index_buffer = io.BytesIO()
    np.save(ids_buffer, ids)
    np.savez_compressed(
        index_buffer,
        position_ids=positions,
        cu_seqlens=np.array(cu_seqlens, dtype=np.int32),
        row_splits=np.cumsum([0, *map(len, bins)]),
        doc_ids=segments["doc_id"].fill_null(0).to_numpy(),
        has_id=segments["doc_id"].is_valid().to_numpy(),
        starts=segments["start"].to_numpy(),
    )
    name = f"shard-{pool['pool'][0].as_py():08d}"
    fs, root = open_folder(uri)
    write_atomically(fs, f"{root}/{name}.ids.npy", ids_buffer.getbuffer())
    write_atomically(fs, f"{root}/{name}.index.npz", index_buffer.getbuffer())
    return pa.table(
        rows_to_batch([(name, len(bins), len(lengths), sum(lengths))], MANIFEST_SCHEMA)
    )


def _read_shard(uri: str, name: str) -> Iterator[pa.RecordBatch]:
    fs, root = open_folder(uri)

    def load(suffix: str):
        with fs.open_input_stream(
            f"{root}/{name}.{suffix}", compression=None
        ) as stream:
            return np.load(io.BytesIO(stream.read()))

    ids = load("ids.npy")
    index = dict(load("index.npz"))
    doc_ids = pa.array(index["doc_ids"], mask=~index["has_id"]).to_pylist()
    sequences = [
        (
            name,
            row,
            ids[row],
            index["position_ids"][row],
            [0, *index["cu_seqlens"][start:end]],
            doc_ids[start:end],
            index["starts"][start:end],
        )
        for row, (start, end) in enumerate(pairwise(index["row_splits"]))
    ]
    batch_size = max(_IDS_PER_BATCH // ids.shape[1], 1)
    for start in range(0, len(sequences), batch_size):
        batch_rows = (
            (name, row, tokens.astype(np.int32), positions.astype(np.int32), *segments)
            for name, row, tokens, positions, *segments in sequences[
                start : start + batch_size
            ]
        )
        yield rows_to_batch(batch_rows, SEQUENCE_SCHEMA)
