"""Test the conversation trie against brute-force prefix enumeration, using synthetic turns."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rolesieve.llm import prefix_trie
from rolesieve.llm.prefix_trie import METRIC_COLUMNS, build_prefix_trie
from tests.support import (
    LARGE_DATA_CONF,
    get_max_partition_fraction,
    get_query_plan,
    rows,
    settings,
    table,
)

OUTPUT_COLUMNS = ("conv_id", "depth", "parent_conv_id", *METRIC_COLUMNS, "ends_sha256")
SMALL_BATCH_CONF = LARGE_DATA_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}


def make_turns_df(spark, records):
    extra_cols = dict.fromkeys(
        ("path", "depth", "step", "place", "words"), F.lit("extra")
    )
    schema = "conv_id bigint, turn int, role string, text string"
    return table(spark, schema, records).repartition(3).withColumns(extra_cols)


def number_turns(conversations: dict) -> list[tuple]:
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def reference_trie(conversations: dict) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    n_children = defaultdict(int)
    subtrees = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in ids_by_prefix:
        n_children[prefix[:-1]] += bool(prefix)
        for depth in range(len(prefix) + 1):
            subtrees[prefix[:depth]].append(prefix)

    def count_saved_words(prefix: tuple) -> int:
        words = re.findall(r"[^ \t-\r]+", prefix[-1][1]) if prefix else []
        return (len(ids_by_prefix[prefix]) - 1) * len(words)

    nodes = []
    for prefix, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        position = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        subtree_metrics = sum(not n_children[p] for p in subtrees[prefix]), sum(
            map(count_saved_words, subtrees[prefix])
        )
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        nodes.append(
            (*position, len(ids), n_children[prefix], *subtree_metrics, digest)
        )
    return sorted(nodes, key=lambda node: node[:2])


@pytest.mark.parametrize(("changes", "fan_in_bits"), [({}, 8), (SMALL_BATCH_CONF, 1)])
def test_trie_matches_reference_regardless_of_partitioning(
    spark, monkeypatch, changes, fan_in_bits
):
    monkeypatch.setattr(prefix_trie, "FAN_IN_BITS", fan_in_bits)
    rng = random.Random(1)
    choices = [
        ("user", "hi there"),
        ("user", "why"),
        ("assistant", "why"),
        ("user", "a b c"),
    ]
    conversations = {
        i: rng.choices(choices, k=rng.randint(0, 6)) for i in range(-50, 250)
    }
    conversations |= dict.fromkeys(range(1_000, 1_150), choices[:2])
    long_conv = rng.choices(choices, k=120)
    conversations |= {
        2_000 - end: [*long_conv[:end], ("user", str(end))] for end in range(0, 120, 4)
    }
    conv_ids = table(spark, "conv_id bigint", list(zip(conversations)))
    with settings(spark, changes):
        trie = build_prefix_trie(
            make_turns_df(spark, number_turns(conversations)), conv_ids
        )
        assert rows(trie.with_ending_digests(), *OUTPUT_COLUMNS) == reference_trie(
            conversations
        )


def test_handles_edge_case_turns(spark):
    long_text = "word\xa0joined \x0b" * 100_000
    records = [
        (1, 7, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
        (3, 0, "a", "1:b"),
        (4, 0, "a:1", "b"),
        (None, 0, "user", "lost"),
    ]
    prefix = [("", ""), ("user", long_text)]
    expected = {
        1: prefix,
        2: [*prefix, prefix[1]],
        3: [("a", "1:b")],
        4: [("a:1", "b")],
    }
    trie = build_prefix_trie(turns := make_turns_df(spark, records))
    assert rows(trie.with_ending_digests(), *OUTPUT_COLUMNS) == reference_trie(expected)
    assert rows(trie.with_turns(turns), "conv_id", "depth", "role", "text") == [
        (1, 0, None, None),
        (1, 1, "", ""),
        (1, 2, "user", long_text),
        (2, 3, "user", long_text),
        (3, 1, "a", "1:b"),
        (4, 1, "a:1", "b"),
    ]
    assert build_prefix_trie(make_turns_df(spark, [])).with_ending_digests().isEmpty()


def test_tied_turns_are_ordered_deterministically(spark):
    records = [(1, 0, "user", text) for text in "abc"] + [
        (2, 0, "user", text) for text in "cab"
    ]
    nodes = build_prefix_trie(make_turns_df(spark, records)).nodes
    assert rows(nodes, "depth", "n_convs") == [(depth, 2) for depth in range(4)]


def test_duplicates_do_not_skew_partitions_and_text_is_not_shuffled(spark, monkeypatch):
    captured = []
    materialize = prefix_trie.materialize
    monkeypatch.setattr(
        prefix_trie, "materialize", lambda df: captured.append(df) or materialize(df)
    )
    text_expr = "if(id % 2 = 0 OR id < 20000, 'hello', string(id)) AS text"
    turns = spark.range(40_000).selectExpr(
        "id div 2 AS conv_id", "id AS turn", "'u' AS role", text_expr
    )
    with settings(spark, LARGE_DATA_CONF):
        trie = build_prefix_trie(turns)
        assert get_max_partition_fraction(captured[0].select(F.explode("ended"))) < 0.25
    assert not re.search(r"\) Exchange\nInput .*text#", get_query_plan(captured[0]))
    assert rows(trie.nodes.filter("depth = 1"), *METRIC_COLUMNS) == [
        (20_000, 10_001, 10_001, 29_998)
    ]
