"""Helpers for building small synthetic test corpora."""

import random
import zlib
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score Fingerprint _marks _cut _word _passes words start ids a.b _key _found".split()


def generate_words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abdeéiklmnorstu", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int) -> str:
    return " ".join(generate_words(seed, count))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholder words."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{len(positions)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition (``doc_id``, ``text``) DataFrame with extra conflicting columns."""
    docs = table(spark, "doc_id bigint, text string", list(records)).repartition(3)
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its component using naive label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def copy_with_corrupted_labels(
    source: str,
    target: Path,
    column: str,
    corrupt_fn: Callable,
    fold: int,
    n_folds: int,
) -> str:
    """Copy the documents and labels tables, applying ``corrupt_fn`` to ``column`` in one fold."""
    for name in ("documents.parquet", "labels.parquet"):
        source_table = pq.read_table(f"{source}/{name}")
        records = source_table.to_pylist()
        for row in records if column in source_table.column_names else ():
            if zlib.crc32(str(row["doc_id"]).encode()) % n_folds == fold:
                row[column] = corrupt_fn(row[column])
        pq.write_table(
            pa.Table.from_pylist(records, source_table.schema), target / name
        )
    return str(target)
