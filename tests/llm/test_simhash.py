"""Tests comparing SimHash grouping and connected components with brute-force results."""

import random
import re
import string
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from rolesieve.llm import queries, simhash
from rolesieve.llm.bk_tree import BKTree
from rolesieve.llm.components import connected_components
from rolesieve.llm.simhash import SimHashSettings
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    generate_text,
    reference_connected_components,
)
from tests.support import LARGE_DATA_CONF, get_query_plan, rows, settings, table


def reference_simhash(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0d]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming(a: int, b: int) -> int:
    return ((a ^ b) % (1 << 64)).bit_count()


def generate_fingerprint_cluster(seed: int, size: int, max_flips: int) -> list[int]:
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(size))
    return sorted(
        {(centre ^ sum(1 << bit for bit in bits)) - (1 << 63) for bits in flips}
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t",
        "One",
        "one TWO",
        "a b c d",
        "É\xa0é\x1cx\x0by\x0cz İ",
        "a b " * 40_000,
    ],
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text, 3) % (1 << 64) == reference_simhash(text)


def test_bk_tree_finds_exact_neighbors_within_radius():
    fingerprints = generate_fingerprint_cluster(
        1, 300, 6
    ) + generate_fingerprint_cluster(2, 300, 60)
    tree = BKTree(
        nodes := np.array(sorted(set(fingerprints))), BKTree.parents_of(nodes)
    )
    for radius in (0, 2, 5, 64):
        expected = {
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if 0 < hamming(a, b) <= radius
        }
        assert sorted(tree.within(nodes, radius)) == sorted(expected)


def test_bk_tree_search_prunes_most_edges():
    nodes = np.random.default_rng(1).integers(-(2**63), 2**63, 4_096)
    visits = BKTree(nodes, BKTree.parents_of(nodes)).visits(nodes, 2)
    assert (
        sum(len(active_queries) for active_queries, *_ in visits)
        < 0.06 * len(nodes) ** 2
    )


def test_large_broadcast_trees_match_brute_force_components(spark):
    values = np.unique(
        [
            value
            for seed in range(5_000)
            for value in generate_fingerprint_cluster(seed, 4, 3)
        ]
    )
    fingerprints_df = table(spark, "fingerprint bigint", list(zip(values.tolist())))
    edges_df = simhash.find_fingerprint_edges(fingerprints_df, SimHashSettings())
    assert min(
        rows(spark.read.parquet(*edges_df.inputFiles()).selectExpr("size(nodes)"))
    ) > (1_000,)
    assert re.search(r"BroadcastExchange\nInput .*parents#", get_query_plan(edges_df))
    adjacency = (
        (a, values[np.bitwise_count((values ^ a).view(np.uint64)) <= 2]) for a in values
    )
    expected_edges = [(a, b) for a, neighbors in adjacency for b in neighbors]
    assert reference_connected_components(
        values, rows(edges_df)
    ) == reference_connected_components(values, expected_edges)


def test_splitting_oversized_buckets_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", 0)
    values = (
        generate_fingerprint_cluster(2, 700, 5)
        + generate_fingerprint_cluster(3, 40, 3)
        + generate_fingerprint_cluster(4, 100, 40)
    )
    fingerprints_df = table(
        spark, "doc_id bigint, fingerprint bigint", list(enumerate(values))
    )
    with settings(spark, LARGE_DATA_CONF):
        components = dict(
            rows(
                simhash.group_fingerprints(
                    fingerprints_df, SimHashSettings(tree_size=16)
                )
            )
        )
    ids = range(len(values))
    edges = [
        (a, b) for a, b in combinations(ids, 2) if hamming(values[a], values[b]) <= 2
    ]
    assert components == {
        values[i]: min_id
        for i, min_id in reference_connected_components(ids, edges).items()
    }
    assert 50 < len(set(components.values())) < len(values) - 50


def test_connected_components_merges_chain_and_star_graphs_across_tasks(spark):
    edges = [
        *pairwise(range(150)),
        *((1_000, leaf) for leaf in range(1_001, 1_150)),
        (7, 7),
    ]
    labels = dict(
        rows(
            connected_components(
                table(spark, "a bigint, b bigint", edges), links_per_task=40
            )
        )
    )
    assert len(labels) == 300 and len(set(labels.values())) == 2
    assert all((node < 1_000) == (label < 1_000) for node, label in labels.items())


def test_groups_edge_case_rows_and_keeps_one_document_per_group(spark):
    long_text = generate_text(1, 30_000)
    records = [
        (5, long_text),
        (2, replace_words(long_text, 9)),
        (3, None),
        (4, ""),
        (9, "A  b"),
        (8, "a\nB"),
    ]
    docs_df = make_documents_df(
        spark, [*records, (8, "a\nB"), (None, "a b"), (6, "alone")]
    )
    groups = rows(simhash.find_near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert groups == [
        (None, 8),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 2),
        (6, 6),
        (8, 8),
        (8, 8),
        (9, 8),
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == [(None,), (2,), (3,), (6,), (8,)]


def test_query_matches_brute_force(spark, data_dirs):
    docs = rows(queries.read_documents(spark, data_dirs["tiny"]), "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert (
        edges
        and rows(queries.group_near_duplicates(spark, data_dirs["tiny"])) == expected
    )
