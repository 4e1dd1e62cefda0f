"""Test benchmark decontamination on synthetic cases and against brute-force references."""

import math
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from rolesieve.llm import decontamination, queries, window_simhash
from rolesieve.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    generate_text,
    generate_words,
)
from tests.support import get_query_plan, rows, table


def make_benchmark_df(spark, records):
    return table(spark, "item_id bigint, text string", records).withColumn(
        "size", F.lit("extra")
    )


@pytest.mark.parametrize("largest", [1, 11, 31])
def test_simhash_matches_bitwise_majority(spark, largest):
    rng = random.Random(largest)
    windows = [
        (size, [rng.getrandbits(64) - (1 << 63) for _ in range(size)])
        for size in range(1, largest + 1, 2)
    ]
    features_df = spark.createDataFrame(windows, "size int, features array<long>")
    fingerprints = dict(rows(window_simhash.with_simhash(features_df, largest)))
    for size, hashes in windows:
        votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
        assert [fingerprints[size] >> bit & 1 for bit in range(64)] == [
            2 * n > size for n in votes
        ]


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_fingerprints_within_hamming_radius_share_block_key(spark, radius):
    rng, records = random.Random(radius), []
    for pair in range(500):
        value = rng.getrandbits(64)
        flip_mask = sum(1 << i for i in rng.sample(range(64), radius))
        records += [
            (pair, 7, value - (1 << 63)),
            (pair, 7, (value ^ flip_mask) - (1 << 63)),
        ]
    windows = table(spark, "pair int, size int, fingerprint bigint", records)
    blocks = windows.select(
        "pair", "fingerprint", F.explode(window_simhash.hamming_block_keys())
    )
    indexed = window_simhash.explode_probe_keys(
        windows.withColumn("radius", F.lit(radius)), 9
    )
    matches = indexed.join(blocks.toDF("pair", "probe", "block"), ["pair", "block"])
    assert set(rows(matches, "fingerprint", "probe")) == {
        (a, b)
        for (pair_a, _, a), (pair_b, _, b) in product(records, repeat=2)
        if pair_a == pair_b
    }


@pytest.mark.parametrize("most_keys", [12_000, decontamination.MAX_BROADCAST_KEYS])
def test_finds_items_of_any_length_at_any_offset(spark, monkeypatch, most_keys):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_KEYS", most_keys)
    items = [(length, generate_text(length, length)) for length in (*range(1, 42), 300)]
    expected = [
        (n * 10 + offset, n, 1.0, offset) for n, _ in items for offset in range(9)
    ]
    docs = [
        (doc_id, f"{generate_text(('pad', doc_id), offset)} {generate_text(n, n)}")
        for doc_id, n, _, offset in expected
    ]
    assert (
        rows(
            find_contamination(
                make_documents_df(spark, docs), make_benchmark_df(spark, items)
            )
        )
        == expected
    )


def test_finds_trimmed_short_items_at_any_offset(spark):
    items = [(n, generate_text(n, n)) for n in range(6, 21)]
    docs = []
    expected = []
    for (n, _), left_trim, right_trim, offset in product(
        items, range(3), range(3), range(9)
    ):
        doc_id = len(docs)
        similarity = (n - 4 - left_trim - right_trim) / (n - 4)
        words = (
            generate_words(("pad", doc_id), offset)
            + generate_words(n, n)[left_trim : n - right_trim]
            + generate_words(("end", doc_id), 9)
        )
        docs.append((doc_id, " ".join(words)))
        if similarity >= 0.8:
            expected.append((doc_id, n, similarity))
    matches = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    matches = rows(matches, "doc_id", "item_id", "similarity")
    assert len(matches) == len(expected) and matches == expected


@pytest.mark.parametrize("width", [2, 5])
def test_single_shingle_matches_at_low_threshold(spark, width):
    settings = decontamination.DecontaminationSettings(
        shingle_words=width, threshold=0.02
    )
    item = generate_words("item", 40)
    docs = [
        (i, " ".join(generate_words(i, i) + item[20 : 20 + width])) for i in range(9)
    ]
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(item))])
    assert find_contamination(
        make_documents_df(spark, docs), benchmark_df, settings
    ).count() == len(docs)


def test_finds_copies_with_inserted_words(spark):
    items = [(n, generate_text(n, n)) for n in (28, 38)]
    docs = []
    expected = []
    for (n, _), n_inserted, offset in product(items, (1, 3, 14), (0, 5, 40)):
        doc_id, words = len(docs), generate_words(n, n)
        words[n // 2 : n // 2] = generate_words(("inserted", doc_id), n_inserted)
        docs.append(
            (
                doc_id,
                " ".join(
                    generate_words(("pad", doc_id), offset)
                    + words
                    + generate_words(("end", doc_id), 30)
                ),
            )
        )
        expected.append((doc_id, n, (n - 8) / (n - 4), offset))
    assert (
        rows(
            find_contamination(
                make_documents_df(spark, docs), make_benchmark_df(spark, items)
            )
        )
        == expected
    )


def test_item_shorter_than_shingle_requires_full_match(spark):
    texts = [
        "Who wrote Moby Dick?",
        "So who wrote MOBY-DICK then",
        "Who wrote Dick Moby",
        "Who",
    ]
    benchmark_df = make_benchmark_df(spark, [(1, texts[0])])
    matches = find_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert rows(matches) == [(0, 1, 1.0, 0), (1, 1, 1.0, 1)]


@pytest.mark.parametrize(
    "template", ["which of the following", generate_text("template", 25)]
)
def test_shared_template_generates_few_candidates(spark, monkeypatch, template):
    benchmark_df = make_benchmark_df(
        spark, [(i, f"{template} {generate_text(i, 6 + i % 40)}") for i in range(300)]
    )
    clean = [
        (i, f"{generate_text(-i, 30)} {template} {generate_text(i / 7, 30)}")
        for i in range(1, 501)
    ]
    captured = []
    search = decontamination.candidate_places
    monkeypatch.setattr(
        decontamination,
        "candidate_places",
        lambda *args: captured.append(search(*args)) or captured[-1],
    )
    matches = find_contamination(
        make_documents_df(spark, [*clean, (0, f"{template} {generate_text(9, 15)}")]),
        benchmark_df,
    )
    assert rows(matches) == [(0, 9, 1.0, 0)] and captured[0].count() < 300 * 500 * 0.002


def test_recall_on_edited_copies_is_high_and_depends_on_radius(spark):
    rng = random.Random(1)
    vocabulary = generate_words("vocabulary", 5_000)
    frequencies = [1 / rank for rank in range(1, len(vocabulary) + 1)]

    def sample_words(n_words: int) -> list[str]:
        return rng.choices(vocabulary, frequencies, k=n_words)

    def get_shingles(words: list[str]) -> set[tuple[str, ...]]:
        return set(zip(*(words[offset:] for offset in range(5))))

    items = [sample_words(rng.randint(10, 150)) for _ in range(150)]
    docs = []
    expected = {}
    item_counts = Counter(shingle for item in items for shingle in get_shingles(item))
    weights = {
        key: math.ceil(1000 * math.log1p(len(items) / n))
        for key, n in item_counts.items()
    }
    for doc_id in range(1_500):
        edited = (item := items[doc_id % len(items)])[rng.randint(0, 2) :]
        for i in rng.sample(range(len(edited)), max(len(item) // 36, 1)):
            edited[i : i + rng.randint(0, 1)] = sample_words(rng.randint(0, 1))
        docs.append(
            (
                doc_id,
                " ".join(
                    edited := sample_words(rng.randint(0, 30))
                    + edited
                    + sample_words(10)
                ),
            )
        )
        overlap = get_shingles(item) & get_shingles(edited)
        item_shingles = get_shingles(item)
        if (
            containment := sum(map(weights.get, overlap))
            / sum(map(weights.get, item_shingles))
        ) >= 0.8:
            expected[doc_id, doc_id % len(items)] = containment

    def compute_recall(**overrides) -> float:
        benchmark_df = make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
        settings = decontamination.DecontaminationSettings(**overrides)
        matches = rows(
            find_contamination(make_documents_df(spark, docs), benchmark_df, settings)
        )
        assert all(
            expected[doc_id, item_id] == similarity
            for doc_id, item_id, similarity, _ in matches
        )
        return len(matches) / len(expected)

    assert len(expected) > 1_000 and compute_recall() >= 0.99
    assert (
        compute_recall(by_halves=False, radius=0) < 0.8
        and compute_recall(by_halves=False) >= 0.99
    )


def test_flags_modified_copies_and_keeps_clean_or_empty_documents(spark, monkeypatch):
    item = generate_text("item", 50)
    template = generate_text("template", 45)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "too short an item"),
    ]
    items += [(10 + i, f"{template} {generate_text(i, 8)}") for i in range(20)]
    contaminated = [
        (1, generate_text(1, 50_000) + ", " + item.upper().replace(" ", " -\n")),
        (2, f"{replace_words(item, 25)} {replace_words(item, 24)}"),
        (3, item.split(" ", 3)[3]),
        (3, item.split(" ", 3)[3]),
        (None, item),
    ]
    clean = [
        (4, None),
        (5, ""),
        (6, "too short"),
        (7, generate_text("item", 30)),
        (8, template),
    ]
    docs = make_documents_df(spark, contaminated + clean)
    plans = []
    materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    matches = find_contamination(docs, make_benchmark_df(spark, items))
    assert not re.search(
        "Python|Pandas|InArrow", "".join([*plans, get_query_plan(matches)])
    )
    expected = [(None, 1.0, 0), (1, 1.0, 50_000), (2, 41 / 46, 0), (3, 43 / 46, 0)]
    assert rows(matches) == [
        (doc_id, item_id, *rest) for doc_id, *rest in expected for item_id in (None, 1)
    ]
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert (
        clean_df.columns == docs.columns and rows(clean_df, "doc_id", "text") == clean
    )


def test_empty_benchmark_or_corpus_has_no_contamination(spark):
    docs = make_documents_df(spark, [(1, generate_text(1, 100))])
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 1
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "an item")])
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, data_dirs):
    def get_shingles(text: str) -> set[tuple[str, ...]]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(5))))

    data_dir = data_dirs["small"]
    items = [
        get_shingles(text)
        for _, text in rows(queries.read_table(spark, data_dir, "benchmark"))
    ]
    flags = dict(
        rows(queries.flag_contamination(spark, data_dir), "doc_id", "contaminated")
    )
    for doc_id, text in rows(queries.read_documents(spark, data_dir), "doc_id", "text"):
        doc_shingles = get_shingles(text)
        assert flags[doc_id] == any(
            len(item & doc_shingles) >= 0.8 * len(item) for item in items
        )
    assert any(flags.values())
