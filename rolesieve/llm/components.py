"""Compute the connected components of a graph from its edge list."""

import math
from collections.abc import Hashable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rolesieve.llm.documents import rows_to_batch, rows_of
from rolesieve.sources.scratch import materialize

EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
_STAR_SCHEMA = pa.schema(
    {"node": pa.int64(), "rank": pa.int64(), "component": pa.int64()}
)


class DisjointSets:
    """Task-local union-find that uses each set's smallest member as its root."""

    def __init__(self) -> None:
        self.parents: dict = {}

    def find(self, node: Hashable) -> Hashable:
        parents = self.parents
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    def union(self, a: Hashable, b: Hashable) -> bool:
        """Merge the sets containing ``a`` and ``b``, and return whether they were disjoint."""
        low, high = sorted((self.find(a), self.find(b)))
        self.parents[high] = low
        return low != high


def connected_components(
    edges_df: DataFrame, links_per_task: int = 200_000, seed: int = 0
) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with a representative of its ``component``.

    Edges are hash-partitioned on both endpoints, so high-degree nodes do not cause skew. Each task
    runs union-find on its partition, every node is contracted into the lowest-ranked node that any
    task connected it to, and the contracted graph is solved recursively. Ranks are hashes, so even
    a long chain shrinks by a steady factor. Each level is materialized in shared scratch storage.
    """
    edges_df = materialize(edges_df.select("a", "b").where(F.col("a") != F.col("b")))
    n_partitions = max(math.ceil(edges_df.count() / links_per_task), 1)
    ranked_df = edges_df.select(
        F.pmod(F.xxhash64("a", "b"), F.lit(n_partitions)).alias("share"),
        F.xxhash64(F.lit(seed), "a").alias("rank_a"),
        "a",
        F.xxhash64(F.lit(seed), "b").alias("rank_b"),
        "b",
    )
    stars_df = ranked_df.groupBy("share").applyInArrow(
        _contract_to_stars, from_arrow_schema(_STAR_SCHEMA)
    )
    if n_partitions == 1:
        return materialize(stars_df.drop("rank"))

    mapping_df = materialize(
        stars_df.groupBy("node").agg(F.min_by("component", "rank").alias("to"))
    )
    for endpoint in ("a", "b"):
        joined_df = edges_df.join(
            mapping_df.withColumnRenamed("node", endpoint), endpoint
        )
        edges_df = joined_df.drop(endpoint).withColumnRenamed("to", endpoint)
    components_df = connected_components(
        edges_df.distinct(), links_per_task, seed + 1
    ).withColumnRenamed("node", "to")
    labelled_df = mapping_df.join(components_df, "to", "left")
    return materialize(
        labelled_df.select("node", F.coalesce("component", "to").alias("component"))
    )


def _contract_to_stars(share: pa.Table) -> pa.Table:
    sets = DisjointSets()
    for _, rank_a, a, rank_b, b in rows_of(share):
        sets.union((rank_a, a), (rank_b, b))
    stars = [(node, *sets.find((rank, node))) for rank, node in list(sets.parents)]
    return pa.table(rows_to_batch(stars, _STAR_SCHEMA))
