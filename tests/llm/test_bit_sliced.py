"""Tests for bit-sliced search, checked against brute-force inner products."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from rolesieve.llm import queries
from rolesieve.llm.bit_sliced import SlicedBlock, build_index, search
from rolesieve.llm.vector_tiles import quantise
from tests.support import rows


def vectors(spark, records):
    df = spark.createDataFrame(records, "vec_id long, embedding array<float>")
    return quantise(
        df.withColumns({name: F.lit("extra") for name in ("codes", "block")})
    )


@pytest.mark.parametrize(
    ("n_rows", "n_dims", "spread"), [(1, 1, 1), (64, 3, 2), (333, 20, 10**8)]
)
def test_block_returns_top_k_and_breaks_ties_by_smallest_id(n_rows, n_dims, spread):
    rng = np.random.default_rng(n_rows)
    codes = rng.integers(-spread, spread, (n_rows, n_dims))
    ids = rng.permutation(n_rows)
    block = SlicedBlock.of(ids, codes)
    for query in [
        np.zeros(n_dims, int),
        *rng.integers(-spread, spread + 1, (20, n_dims)),
    ]:
        ranked = sorted(
            (-score, vec_id) for score, vec_id in zip(codes @ query, ids) if vec_id != 3
        )
        for k in (1, 10, 500):
            top_k = block.top(query, k, without_id=3)
            assert (
                sorted((-score, block.ids[row]) for row, score in top_k) == ranked[:k]
            )


def test_multi_block_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    codes = np.vstack([rng.integers(-3, 4, (200, 6)), np.ones((100, 6), int)])
    df = vectors(spark, [(i, (code / 1024).tolist()) for i, code in enumerate(codes)])
    result = search(
        build_index(df, 70), df.filter("vec_id % 10 = 0"), 5, tile_bytes=448
    )
    expected = []
    for query_id in range(0, 300, 10):
        ranked = sorted(
            (-s, i) for i, s in enumerate(codes @ codes[query_id]) if i != query_id
        )
        expected += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(ranked[:5], start=1)
        ]
    assert rows(result) == expected


def test_handles_invalid_empty_ragged_and_duplicate_vectors(spark):
    invalid = [None, [1.0, None], [math.nan], [-math.inf], [3e38, math.inf]]
    valid = [(0, [1.0, -0.0001]), (1, []), (2, [2.0]), (2, [2.0]), (3, [0.0, 1.0, 5.0])]
    df = vectors(spark, [*valid, (None, [9.0]), *enumerate(invalid, start=4)])
    result = search(build_index(df), df.filter("vec_id IN (0, 4)"), 10)
    assert rows(result) == [
        (0, 1, 2, 2**21),
        (0, 2, 2, 2**21),
        (0, 3, 1, 0),
        (0, 4, 3, -1024),
    ]
    empty_df = vectors(spark, [])
    zero_dim_df = vectors(spark, [(1, []), (2, [])])
    assert search(build_index(empty_df), df, 10).isEmpty()
    assert rows(search(build_index(zero_dim_df), zero_dim_df, 10)) == [
        (1, 1, 2, 0),
        (2, 1, 1, 0),
    ]


def test_duplicate_rows_are_indexed_once(spark):
    df = quantise(
        spark.range(100_001).selectExpr("least(id, 1) vec_id", "array(1.0) embedding")
    )
    index = build_index(df)
    assert sum(n for (n,) in rows(index.select(F.size("ids")))) == 2
    result = search(index, df.filter("vec_id = 0"), 3)
    assert rows(result) == [(0, rank, 1, 2**20) for rank in (1, 2, 3)]


def test_block_scores_are_exact_across_int64_range():
    codes = [[-(2**63), 1], [2**63 - 1, -1], [0, 2**62], [-5, 7]]
    block = SlicedBlock.of(np.arange(4), np.array(codes))
    for x, y in codes:
        expected = [(i, x * a + y * b) for i, (a, b) in enumerate(codes)]
        assert sorted(block.top(np.array([x, y]), 4, without_id=-1)) == expected


def test_large_magnitude_vectors_raise_only_on_actual_overflow(spark):
    df = vectors(spark, [(0, [1.0]), (1, [2.0**30]), (2, [-(2.0**30)])])
    index = build_index(df)
    expected = [(0, 1, 1, 2**50), (1, 1, 0, 2**50), (2, 1, 0, -(2**50))]
    assert rows(search(index, df, 1)) == expected
    with pytest.raises(
        Exception, match="The score of vectors . and . overflows a long"
    ):
        search(index, df, 2).collect()
    with pytest.raises(
        Exception, match="The score of vectors 3 and 1 overflows a long"
    ):
        search(index, vectors(spark, [(3, [2.0**30])]), 1).collect()
    with pytest.raises(Exception, match="A code of vector 7 overflows a long"):
        vectors(spark, [(7, [3e38])]).collect()


def test_top_inner_products_matches_reference_sql(spark, data_dirs):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dirs['medium']}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = sorted(conn.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall())
    assert (
        expected
        and rows(queries.top_inner_products(spark, data_dirs["medium"])) == expected
    )
