"""Near-duplicate paragraph detection using MinHash LSH with exact Jaccard verification."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rolesieve.llm.components import DisjointSets, connected_components
from rolesieve.llm.documents import rows_to_batch, split_batches
from rolesieve.llm.hashing import RollingHash, mix_bits
from rolesieve.operators.sieve import split_by_bloom_filter
from rolesieve.sources.scratch import materialize

# A pair of similar paragraphs, with the start and end word offsets of the shared span in each.
_EDGE_SCHEMA = pa.schema(
    dict.fromkeys(("a", "a_first", "a_end", "b", "b_first", "b_end"), pa.int64())
)


class Banding:
    """MinHash LSH bands, tuned so a pair at the threshold collides with probability >= ``recall``.

    Among the layouts that meet this target within ``max_hashes``, the one with the most rows per
    band is chosen, because it produces the fewest false positives.
    """

    def __init__(self, threshold: float, recall: float, max_hashes: int):
        def count_required_bands(rows: int) -> int:
            miss_prob = max(1 - threshold**rows, 1e-12)
            return math.ceil(math.log(1 - recall) / math.log(miss_prob))

        feasible_rows = [
            n
            for n in range(1, max_hashes + 1)
            if n * count_required_bands(n) <= max_hashes
        ]
        if not feasible_rows:
            raise ValueError(f"{max_hashes} hashes cannot give a recall of {recall}")
        self.rows = feasible_rows[-1]
        self.bands = count_required_bands(feasible_rows[-1])
        seeds = np.arange(1, self.rows * self.bands + 1, dtype=np.uint64)
        self._multipliers = mix_bits(seeds) | np.uint64(1)

    def keys(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return LSH keys: one row per range of the 32-bit ``shingles`` and one column per band."""
        padded = np.append(shingles, np.uint32(0))
        bounds = np.column_stack([starts, ends]).ravel()
        keys = np.zeros((len(starts), self.bands), dtype=np.uint64)
        for i, multiplier in enumerate(self._multipliers):
            min_hashes = np.minimum.reduceat(
                padded * multiplier.astype(np.uint32), bounds
            )[::2]
            keys[:, i // self.rows] += min_hashes * multiplier
        return keys.view(np.int64)


def find_band_collisions(paragraphs: DataFrame) -> DataFrame:
    """Explode distinct paragraphs' ``bands``, keeping each shared ``band`` and its ``size``."""
    exploded = paragraphs.withColumn("band", F.explode("bands")).drop("bands")
    buckets = materialize(
        exploded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    )
    return materialize(
        split_by_bloom_filter(exploded, "band", buckets.select("band")).maybe.join(
            buckets, "band"
        )
    )


def find_similarity_edges(
    collisions: DataFrame,
    wordings: DataFrame,
    shingle_words: int,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Return enough materialized edges to connect all candidate pairs that meet the threshold.

    Each bucket is verified in tiles of about ``tile_size`` paragraphs, and a tile emits only edges
    that merge two components. Oversized buckets are tiled differently in each band, so
    near-duplicates end up in one component without an all-pairs comparison. Only paragraphs still
    outside their bucket's largest component are then compared against all of its tiles, so no
    connection is missed. ``wordings`` may contain duplicate rows.
    """
    verify = partial(
        _verify_candidates,
        wordings=wordings,
        shingle_words=shingle_words,
        threshold=threshold,
    )

    def verify_within_tiles(members: DataFrame) -> DataFrame:
        empty_probes = F.array().cast("array<long>").alias("visitors")
        return verify(
            _split_into_tiles(members, tile_size).select("members", empty_probes)
        )

    is_oversized = F.col("size") > tile_size
    collisions = collisions.select("digest", "band", "size")
    if collisions.where(is_oversized).isEmpty():
        return verify_within_tiles(collisions)
    oversized = _prune_large_buckets(
        collisions.where(is_oversized), wordings, shingle_words, threshold
    )
    edges = verify_within_tiles(collisions.where(~is_oversized).unionByName(oversized))

    oversized = oversized.where(is_oversized)
    components = connected_components(edges)
    labelled = oversized.join(
        components.withColumnRenamed("node", "digest"), "digest", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "digest"))
    component_sizes = labelled.groupBy("band", "component").count().groupBy("band")
    largest = component_sizes.agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("size"),
    )
    largest = materialize(largest.where(F.col("size") > 0))
    if largest.isEmpty():
        return edges
    probes = labelled.drop("size").join(largest, "band").where("component != largest")
    probe_tiles = _split_into_tiles(probes, tile_size).withColumnRenamed(
        "members", "visitors"
    )
    return edges.union(
        verify(
            _split_into_tiles(oversized, tile_size)
            .join(probe_tiles, "band")
            .drop("band")
        )
    )


def _prune_large_buckets(
    oversized: DataFrame, wordings: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Drop paragraphs from oversized buckets if they have too many unique shingles to match.

    A shingle found in only one of these paragraphs cannot be part of any intersection. Counting
    such shingles prunes paragraphs that only quote a common passage, without pairwise comparison.
    """
    texts = wordings.join(oversized, "digest", "left_semi").select("digest", "wording")
    emit_shingles = partial(_emit_shingle_occurrences, shingle_words=shingle_words)
    unique_ratios = (
        texts.mapInArrow(emit_shingles, "shingle long, digest long, size int")
        .groupBy("shingle")
        .agg(F.count("*"), F.min("digest"), F.min("size"))
        .toDF("shingle", "n_batches", "digest", "size")
        .where("n_batches = 1 AND digest IS NOT NULL")
        .groupBy("digest")
        .agg((F.count("*") / F.min("size")).alias("own_share"))
    )
    unmatchable = unique_ratios.where(F.col("own_share") > 1 - threshold + 1e-9)
    remaining = materialize(
        oversized.drop("size").join(unmatchable, "digest", "left_anti")
    )
    return remaining.join(
        materialize(remaining.groupBy("band").agg(F.count("*").alias("size"))), "band"
    )


def _emit_shingle_occurrences(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct shingles with their paragraph's digest and shingle count.

    ``digest`` and ``size`` are null for shingles that occur more than once in the batch.
    """
    for batch in split_batches(batches):
        words = pc.split_pattern(batch["wording"], " ")
        hashes = (
            RollingHash.of_words(words.flatten()).runs(shingle_words).view(np.int64)
        )
        row_indices = pc.list_parent_indices(words).to_numpy()
        starts = np.flatnonzero(
            row_indices[: len(hashes)] == row_indices[shingle_words - 1 :]
        )
        shingles, first_indices, counts = np.unique(
            hashes[starts], return_index=True, return_counts=True
        )
        source_rows = pa.array(row_indices[starts[first_indices]], mask=counts > 1)
        sizes = pa.array(np.bincount(row_indices[starts]), pa.int32())
        columns = [shingles, batch["digest"].take(source_rows), sizes.take(source_rows)]
        yield pa.record_batch(columns, ["shingle", "digest", "size"])


def _split_into_tiles(collisions: DataFrame, tile_size: int) -> DataFrame:
    tile_id = F.pmod(F.xxhash64("band", "digest"), F.ceil(F.col("size") / tile_size))
    members = F.sort_array(F.collect_list("digest")).alias("members")
    return collisions.groupBy("band", tile_id).agg(members).select("band", "members")


def _verify_candidates(
    meetings: DataFrame, wordings: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Verify each candidate group in ``meetings`` and materialize the resulting edges.

    If a group has probe paragraphs (``visitors``), they are compared against its ``members``.
    Otherwise the members are compared pairwise. Most pairs collide in many bands, so groups are
    deduplicated before joining the text.
    """
    candidates = meetings.distinct().select(
        F.xxhash64(F.size("members"), "members", "visitors").alias("meeting"),
        F.size("members").alias("n_members"),
        F.posexplode(F.concat("members", "visitors")).alias("seat", "digest"),
    )
    is_probe = (F.col("seat") >= F.col("n_members")).alias("visits")
    paragraphs = F.sort_array(
        F.collect_set(F.struct(is_probe, "digest", "wording"))
    ).alias("seated")
    groups = candidates.join(wordings, "digest").groupBy("meeting").agg(paragraphs)

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_edges = (
                _compute_jaccard_edges(group.as_py(), shingle_words, threshold)
                for group in batch["seated"]
            )
            yield rows_to_batch(
                (edge for edges in group_edges for edge in edges), _EDGE_SCHEMA
            )

    return materialize(
        groups.select("seated").mapInArrow(verify, from_arrow_schema(_EDGE_SCHEMA))
    )


def _compute_jaccard_edges(
    paragraphs: Sequence[dict], shingle_words: int, threshold: float
) -> Iterator[tuple]:
    """Yield edges that meet the Jaccard threshold and merge two components.

    Shingles get collision-free ids, and each paragraph's shingle set is an integer bitset.
    """
    vocab: dict[tuple[str, ...], int] = {}
    shingle_ids, bitsets = [], []
    for words in (paragraph["wording"].split() for paragraph in paragraphs):
        shingles = zip(
            *(islice(words, offset, None) for offset in range(shingle_words))
        )
        shingle_ids.append(
            [vocab.setdefault(shingle, len(vocab)) for shingle in shingles]
        )
        bits = np.zeros(len(vocab), dtype=bool)
        bits[shingle_ids[-1]] = True
        bitsets.append(
            int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
        )

    def find_shared_span(index: int, other_index: int) -> tuple[int, int, int]:
        n_before, n_after = (
            next(
                i
                for i, shingle_id in enumerate(shingles)
                if bitsets[other_index] >> shingle_id & 1
            )
            for shingles in (shingle_ids[index], reversed(shingle_ids[index]))
        )
        return (
            paragraphs[index]["digest"],
            n_before,
            len(shingle_ids[index]) + shingle_words - 1 - n_after,
        )

    sizes = [bitset.bit_count() for bitset in bitsets]
    components = DisjointSets()
    members = [i for i, paragraph in enumerate(paragraphs) if not paragraph["visits"]]
    probes = range(len(members), len(paragraphs))
    for a, b in product(probes, members) if probes else combinations(members, 2):
        n_common = (bitsets[a] & bitsets[b]).bit_count()
        if n_common / (
            sizes[a] + sizes[b] - n_common
        ) >= threshold and components.union(a, b):
            yield *find_shared_span(a, b), *find_shared_span(b, a)
