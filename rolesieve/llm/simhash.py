"""Near-duplicate document detection using SimHash and BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. The distinct
fingerprints are split into shards, each shard builds a BK-tree, and each tree is joined to the
shards that need to query it. Comparing all pairs of shards would be quadratic, so fingerprints are
first grouped into buckets of a few shards each. Bucketing uses as few bits as needed and guarantees
that any two fingerprints within the Hamming radius share a bucket.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rolesieve.functions.expressions import literal
from rolesieve.llm.bk_tree import BKTree
from rolesieve.llm.components import EDGE_SCHEMA, DisjointSets, connected_components
from rolesieve.llm.documents import (
    rows_to_batch,
    doc_id,
    select_id_and_text,
    split_batches,
)
from rolesieve.operators.frames import union_by_name, unique_column_name
from rolesieve.operators.joins import find_hot_keys, salted_left_join
from rolesieve.operators.sieve import split_by_bloom_filter
from rolesieve.session import get_shuffle_partitions
from rolesieve.sources.scratch import materialize, materialize_with_metric

HASH_SEED = 42
SHARDS_PER_BUCKET = 2
MAX_BROADCAST_NODES = 1_000_000

_ALL_BITS = (1 << 64) - 1
_SHINGLE_BATCH_SIZE = 1 << 16
_BUCKET_KEYS = ["mask", "bits"]
_TREE_SCHEMA = pa.schema(
    {
        "mask": pa.int64(),
        "bits": pa.int64(),
        "shard": pa.int64(),
        "nodes": pa.list_(pa.int64()),
        "parents": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle length in words, maximum Hamming distance for a match, and BK-tree size."""

    shingle_words: int = 3
    radius: int = 2
    tree_size: int = 4096


def fingerprint(text: str, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer, or 0 if it has no words.

    Only A-Z is lowercased and only ASCII whitespace separates words. Repeated shingles count
    every time, a text shorter than a shingle forms a single shingle, and tied bits are set to 0.
    """
    words = text.encode().lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        n_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Null and empty texts get fingerprint 0 and are matched normally. Long texts are not truncated,
    and duplicate rows are preserved. Rows with a null id are matched too, but never supply the
    component id. Other columns are ignored. Empty input gives an empty result.
    """
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=settings.shingle_words)
    fingerprints = materialize(
        select_id_and_text(docs).mapInArrow(
            fingerprint_fn, "doc_id long, fingerprint long"
        )
    )
    groups = group_fingerprints(fingerprints, settings)
    hot_keys = find_hot_keys(fingerprints, "fingerprint")
    grouped_df = salted_left_join(
        fingerprints, groups, "fingerprint", hot_keys, "doc_id"
    )
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id are kept or dropped together, and deduplicated if their text also matches.
    Rows with a null id are always kept. Null and empty texts form one group. Empty input gives an
    empty result.
    """
    keep_col = unique_column_name(docs, "leads")
    id_stats = (
        find_near_duplicate_groups(docs, settings)
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.col("doc_id") == F.col("component_id")).alias(keep_col),
            F.count("*"),
        )
    )
    duplicate_ids = materialize(
        id_stats.where(~F.col(keep_col) | (id_stats[2] > 1)).select("doc_id", keep_col)
    )
    candidates, passthrough_df = split_by_bloom_filter(
        docs, doc_id(), duplicate_ids.select("doc_id")
    )
    flagged_df = candidates.join(duplicate_ids, "doc_id", "left")
    unmatched_df = flagged_df.where(F.col(keep_col).isNull())
    deduped_df = flagged_df.where(F.col(keep_col)).dropDuplicates(["doc_id", "text"])
    return passthrough_df.unionByName(unmatched_df.drop(keep_col)).unionByName(
        deduped_df.drop(keep_col)
    )


def group_fingerprints(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``component_id``, its component's minimum ``doc_id``."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_fingerprint_edges(distinct_df.select("fingerprint"), settings)
    )
    labelled_df = distinct_df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled_df = labelled_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    component_ids = labelled_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return labelled_df.join(materialize(component_ids), "component").select(
        "fingerprint", "component_id"
    )


def find_fingerprint_edges(
    distinct_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return enough edges (``a``, ``b``) within the radius to preserve the connected components.

    Trees are broadcast if they total at most ``MAX_BROADCAST_NODES`` nodes, and shuffled otherwise.
    """
    n_shards = F.ceil(F.col("count") / settings.tree_size)
    shards = (
        _build_buckets(
            distinct_df, settings.radius, settings.tree_size * SHARDS_PER_BUCKET
        )
        .groupBy(
            *_BUCKET_KEYS, F.pmod(F.xxhash64("fingerprint"), n_shards).alias("shard")
        )
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
    )
    indexed_shards = shards.mapInArrow(_build_trees, from_arrow_schema(_TREE_SCHEMA))
    trees, n_nodes = materialize_with_metric(indexed_shards, F.sum(F.size("nodes")))
    probes = trees.select(
        *_BUCKET_KEYS, F.col("shard").alias("asker"), F.col("nodes").alias("probes")
    )
    # Probes are small but CPU-heavy, so stop Spark from coalescing them into a few tasks by size.
    probes = probes.repartition(
        get_shuffle_partitions(distinct_df.sparkSession), *_BUCKET_KEYS
    )
    lookup_df = F.broadcast(trees) if (n_nodes or 0) <= MAX_BROADCAST_NODES else trees
    shard_pairs = probes.join(lookup_df, _BUCKET_KEYS).where(
        F.col("shard") <= F.col("asker")
    )
    search_fn = partial(_search_trees, radius=settings.radius)
    return shard_pairs.select("nodes", "parents", "probes").mapInArrow(
        search_fn, from_arrow_schema(EDGE_SCHEMA)
    )


def _build_buckets(distinct_df: DataFrame, radius: int, max_size: int) -> DataFrame:
    """Group fingerprints by their masked bits into buckets of 2 to ``max_size`` members.

    Two fingerprints within the radius match on at least one of ``radius + 1`` bit blocks. The same
    holds for a bucket's unmasked bits, so an oversized bucket can be split again without losing a
    pair. Fingerprints are distinct, so splitting terminates before the unmasked bits run out.
    """
    zero = F.lit(0).cast("long")
    n_fingerprints = distinct_df.count()
    pending_df = distinct_df.withColumns(
        {"mask": zero, "bits": zero, "count": F.lit(n_fingerprints)}
    )
    if n_fingerprints <= max_size or radius >= 64:
        return pending_df
    largest_by_mask, final_dfs = {0: n_fingerprints}, []
    while largest_by_mask:
        n_bits = {
            mask: math.ceil(math.log2(2 * size / max_size))
            for mask, size in largest_by_mask.items()
        }
        # A bucket still oversized after a split is a cluster that also shares most unmasked bits.
        splits = {
            str(m): _extend_mask(m, radius + 1, 64 if final_dfs else n)
            for m, n in n_bits.items()
        }
        child_masks = literal(splits, "map<string,array<long>>")[
            F.col("mask").cast("string")
        ]
        bucketed_df = pending_df.select(
            "fingerprint", F.explode(child_masks).alias("mask")
        )
        bucketed_df = bucketed_df.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        if final_dfs:
            bucketed_df = bucketed_df.distinct()
        can_split = 64 - F.bit_count("mask") > radius
        sizes = bucketed_df.groupBy(*_BUCKET_KEYS).count().where(F.col("count") > 1)
        sizes = materialize(
            sizes.withColumn("split", (F.col("count") > max_size) & can_split)
        )
        largest_by_mask = dict(
            sizes.where("split").groupBy("mask").max("count").collect()
        )
        joined_df = bucketed_df.join(sizes, _BUCKET_KEYS)
        joined_df = materialize(joined_df) if largest_by_mask else joined_df
        final_dfs.append(joined_df.where(~F.col("split")))
        pending_df = joined_df.where("split")
    return union_by_name(final_dfs)


def _extend_mask(mask: int, n_blocks: int, n_bits: int) -> list[int]:
    """Extend the mask by each of ``n_blocks`` disjoint blocks of unmasked bits, as signed longs."""
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1][
        : n_blocks * n_bits
    ]
    masks = (
        mask & _ALL_BITS | sum(unmasked_bits[block::n_blocks])
        for block in range(n_blocks)
    )
    return [value - (value >> 63 << 64) for value in masks]


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        values = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": pa.array(values, "int64")}
        )


def _build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents = [
            BKTree.parents_of(nodes.values.to_numpy()) for nodes in batch["nodes"]
        ]
        yield batch.append_column(
            "parents", pa.array(parents, _TREE_SCHEMA.field("parents").type)
        )


def _search_trees(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        components, edges = DisjointSets(), []
        for shard_pair in zip(*batch.columns, strict=True):
            nodes, parents, probes = (field.values.to_numpy() for field in shard_pair)
            matches = BKTree(nodes, parents).within(probes, radius)
            edges.extend(edge for edge in matches if components.union(*edge))
        yield rows_to_batch(edges, EDGE_SCHEMA)
