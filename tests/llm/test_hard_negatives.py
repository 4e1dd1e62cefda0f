"""Test hard-negative mining and one-bit quantisation against exact inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rolesieve.llm.hard_negatives import (
    Candidates,
    MiningSettings,
    build_code_index,
    mine_hard_negatives,
)
from rolesieve.llm.one_bit_codes import Codes, quantise_queries, rotate
from rolesieve.llm.vector_tiles import quantise
from tests.support import LARGE_DATA_CONF, get_query_plan, rows, settings


def vectors(spark, records, label_type="int"):
    schema = f"vec_id long, label {label_type}, embedding array<double>"
    extra_cols = dict.fromkeys(
        ("codes", "block", "signs", "rank", "row"), F.lit("extra")
    )
    return quantise(
        spark.createDataFrame(records, schema).withColumns(extra_cols),
        1,
        "label",
        "block",
    )


def reference_hard_negatives(
    records, anchor_ids, config=MiningSettings()
) -> list[tuple]:
    results = []
    for anchor_id, label, vector in (
        record for record in records if record[0] in anchor_ids
    ):
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(vector, other_vector)),
                vec_id,
                other_label == label,
            )
            for vec_id, other_label, other_vector in records
            if vec_id != anchor_id
        )
        for pos_score, pos_id in [
            (-s, vec_id) for s, vec_id, same_label in ranked if same_label
        ][: config.n_positives]:
            lower, upper = (
                config.least_percent * pos_score,
                config.most_percent * pos_score,
            )
            negatives = [
                (vec_id, -s)
                for s, vec_id, same_label in ranked
                if not same_label and lower <= -100 * s <= upper
            ]
            for rank, (vec_id, score) in enumerate(
                negatives[: config.n_negatives], start=1
            ):
                results.append((anchor_id, pos_id, rank, vec_id, pos_score, score))
    return sorted(results)


def cast_vectors_to_float(records) -> list[tuple]:
    return [
        (vec_id, label, list(map(float, vector))) for vec_id, label, vector in records
    ]


def test_rotation_preserves_inner_products():
    points = np.random.default_rng(1).normal(size=(5, 128))
    rotated = rotate(points, 2)
    assert rotated @ rotated.T == pytest.approx(points @ points.T)
    assert np.abs(rotate(np.eye(64), 0)) == pytest.approx(1 / 8)


@pytest.mark.parametrize("levels", [1, 4])
@pytest.mark.parametrize(("width", "spread"), [(64, 2), (64, 2**61), (256, 100)])
def test_intervals_contain_exact_scores(levels, width, spread):
    rng = np.random.default_rng(width)
    dense = rng.integers(-spread, spread, (200, width))
    edge_cases = [
        np.zeros(width, int),
        np.full(width, spread),
        *np.eye(3, width, dtype=int),
    ]
    points = np.vstack(
        [dense, -dense[:20], dense[:20] * (rng.random(width) < 0.05), edge_cases]
    )
    codes = Codes.of(points, levels)
    exact = points.astype(object)
    for query, probe in zip(
        exact[::-3], quantise_queries(points[::-3], levels), strict=True
    ):
        lower, upper = codes.intervals(probe)
        assert (lower <= exact @ query).all() and (exact @ query <= upper).all()


def test_intervals_prune_most_candidates_before_exact_scoring(monkeypatch):
    points = np.random.default_rng(2).normal(size=(20_000, 64))
    points = np.floor(
        256 * points / np.linalg.norm(points, axis=1, keepdims=True)
    ).astype(int)
    block = Candidates(np.arange(19_980), points[20:], Codes.of(points[20:], 4))
    scored = []
    score_fn = Candidates.scores
    monkeypatch.setattr(
        Candidates, "scores", lambda *args: scored.extend(args[2]) or score_fn(*args)
    )
    for anchor, probe in zip(
        points[:20], quantise_queries(points[:20], 4), strict=True
    ):
        exact_scores = block.vectors @ anchor
        lower, upper = band = MiningSettings().band(int(np.sort(exact_scores)[-50]))
        ranked = sorted(
            (-s, i) for i, s in enumerate(exact_scores.tolist()) if lower <= s <= upper
        )
        assert block.best_in_bands(anchor, probe, [band], 3) == [
            [(i, -s) for s, i in ranked[:3]]
        ]
    assert len(scored) < 0.15 * 20 * len(block.ids)


@pytest.mark.parametrize(
    ("levels", "rules"), [(4, MiningSettings()), (1, MiningSettings(2, 40, 0, 100))]
)
def test_tiled_mining_matches_brute_force(spark, levels, rules):
    rng = np.random.default_rng(3)
    # A third of the rows share the same vector, which produces many tied scores.
    points = np.vstack([rng.integers(-4, 5, (400, 7)), np.full((200, 7), 2)])
    records = list(zip(range(600), rng.integers(4, size=600).tolist(), points.tolist()))
    vectors_df = vectors(spark, cast_vectors_to_float(records))
    with settings(spark, LARGE_DATA_CONF):
        index = build_code_index(vectors_df, levels, tile_bytes=4_000)
        result = mine_hard_negatives(index, vectors_df.filter("vec_id % 5 = 0"), rules)
        assert index.n_blocks > 5 and "Cartesian" not in get_query_plan(result)
        assert rows(result) == reference_hard_negatives(
            records, range(0, 600, 5), rules
        )


def test_handles_invalid_duplicate_and_ragged_vectors(spark):
    valid = [
        (0, "a", [10, 0]),
        (1, "a", [10]),
        (2, "a", []),
        (3, "a", [-1, 5]),
        (4, "b", [5, 0, 7]),
        (5, "c", [9]),
        (6, "b", [10]),
        (7, "b", [4]),
        (8, "d", [0, 3] + [1] * 100),
    ]
    invalid_vectors = [None, [9.0, None], [math.nan], [math.inf]]
    invalid = [
        (None, "b", [9.0]),
        (9, None, [9.0]),
        *((10, "b", vec) for vec in invalid_vectors),
    ]
    duplicates = [valid[4], (5, "d", [8]), valid[0]]
    vectors_df = vectors(
        spark, cast_vectors_to_float(valid + duplicates) + invalid, "string"
    )
    result = mine_hard_negatives(
        build_code_index(vectors_df), vectors_df.filter("vec_id IN (0, 8, 9)")
    )
    assert rows(result) == [
        (0, 1, 1, 5, 100, 90),
        (0, 1, 2, 4, 100, 50),
        (0, 2, 1, 8, 0, 0),
    ]
    empty_df = vectors(spark, [])
    assert mine_hard_negatives(build_code_index(empty_df), vectors_df).isEmpty()


def test_scores_are_exact_within_int64_range(spark):
    records = [
        (0, 0, [2**31, 1]),
        (1, 0, [2**31, 1]),
        (2, 1, [2**30, 0]),
        (3, 1, [2**30, 1]),
    ]
    records.append((4, 1, [2**40, 0]))
    vectors_df = vectors(spark, cast_vectors_to_float(records))
    result = mine_hard_negatives(
        build_code_index(vectors_df), vectors_df.filter("vec_id = 0")
    )
    assert (
        rows(result)
        == reference_hard_negatives(records, [0])
        == [(0, 1, 1, 3, 2**62 + 1, 2**61 + 1)]
    )
