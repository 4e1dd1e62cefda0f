"""Tests for the Feistel permutation and shard assignment."""

import hashlib
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from rolesieve.llm import queries
from rolesieve.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import make_documents_df
from tests.support import LARGE_DATA_CONF, rows, settings


def reference_shuffled_position(index: int, size: int, seed: int) -> int:
    """Compute the permuted position with an independent, pure-Python Feistel network."""
    radix = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    left, right = divmod(index, radix)
    for round_key in struct.unpack(
        "<6Q", hashlib.shake_128(str(seed).encode()).digest(48)
    ):
        mixed = right ^ round_key
        mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB % 2**64
        left, right = right, left ^ (mixed ^ mixed >> 31) % radix
    position = left * radix + right
    return (
        position
        if position < size
        else reference_shuffled_position(position, size, seed)
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    indices = np.arange(size)
    permutation = FeistelPermutation(size, seed=7)
    assert sorted(positions := permutation.forward(indices)) == list(indices)
    assert (permutation.backward(positions) == indices).all()


def test_seeded_permutations_are_uncorrelated_and_support_large_sizes():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(20_000, seed).forward(indices) for seed in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([indices, first, np.roll(first, 1), second]) - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**18)
    assert (
        large_permutation.backward(large_permutation.forward(indices)) == indices
    ).all()
    with pytest.raises(ValueError, match="from 0 to 9 "):
        FeistelPermutation(10).forward(np.array([10]))


def test_shards_are_assigned_by_key_rank_and_written_in_slot_order(spark, tmp_path):
    docs_df = make_documents_df(spark, [(i * i - 50, "text") for i in range(500)])
    with settings(spark, LARGE_DATA_CONF):
        write_shards(
            sharded_df := assign_shards(docs_df, 3, seed=5), str(tmp_path / "out")
        )
    positions = [reference_shuffled_position(i, 500, seed=5) for i in range(500)]
    expected = [
        (i * i - 50, i, position % 3, position // 3)
        for i, position in enumerate(positions)
    ]
    assert rows(sharded_df, "doc_id", "row_number", "shard", "slot") == expected
    files = sorted((tmp_path / "out/shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(167))


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(spark):
    records = [
        (1, "a"),
        (1, None),
        (1, ""),
        (None, "b"),
        (2, "x" * 10**6),
        *[(3, "copy")] * 40,
    ]
    docs_df = make_documents_df(spark, records).withColumnRenamed("ids", "Slot")
    with settings(spark, LARGE_DATA_CONF):
        assignments = rows(assign_shards(docs_df, 4), "slot", "shard", "doc_id", "text")
    assert [row[:2] for row in assignments] == [divmod(i, 4) for i in range(45)]
    assert Counter(row[2:] for row in assignments) == Counter(records)
    assert (
        rows(assign_shards(docs_df.coalesce(1), 4), "slot", "shard", "doc_id", "text")
        == assignments
    )
    assert assign_shards(make_documents_df(spark, []), 4).isEmpty()


def test_query_reports_sizes_and_checksums_and_balances_shards(spark, data_dirs):
    result_df = queries.shard_documents(spark, data_dirs["tiny"])
    texts = rows(queries.read_documents(spark, data_dirs["tiny"]), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert rows(result_df, "doc_id", "size", "text_crc32") == expected
    assert rows(result_df, "slot", "shard") == [divmod(i, 8) for i in range(len(texts))]
