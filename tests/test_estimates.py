"""Tests for queries without a single exact answer: approximate counts and term suggestions."""

import math
import random
from dataclasses import replace

import pytest
from rolesieve.operators.terms import find_contained_terms
from rolesieve.plans.domain import build_classified_pool
from rolesieve.queries import features
from rolesieve.sources.tables import Tables
from tests.support import rows, settings, table

DATASETS = ["small", "awkward", "empty"]


def approx_count(count: int):
    return pytest.approx(count, rel=0.02)


def classified(tables: Tables):
    return build_classified_pool(
        tables["postings"], tables["job_industries"], tables.lexicons
    )


@pytest.mark.parametrize("data", DATASETS)
def test_approx_vocabulary_size_is_close_to_exact_count(spark, data_dirs, data):
    term_counts = rows(
        features.count_ngram_terms(spark, data_dirs[data]), "n_words", "n_occurrences"
    )
    result_df = features.approx_vocabulary_size(spark, data_dirs[data])
    counts_by_length = {
        length: [n for n_words, n in term_counts if n_words == length]
        for length in (1, 2)
    }
    expected = [
        (length, sum(counts), approx_count(len(counts)))
        for length, counts in counts_by_length.items()
    ]
    assert rows(result_df, "n_words", "n_occurrences", "n_distinct") == expected
    if data == "awkward":
        assert rows(result_df, "n_words", "n_postings") == [(1, 11), (2, 10)]


def test_find_contained_terms_matches_substring_search(spark):
    rng = random.Random(1)

    def make_terms(count: int, max_length: int) -> set[str]:
        words = [
            "".join(rng.choices("abé", k=rng.randint(2, max_length)))
            for _ in range(count)
        ]
        return {*words, *(" ".join(rng.sample(words, 2)) for _ in range(count))}

    vocabulary = make_terms(300, 9)
    search_terms = make_terms(60, 4)
    matches_df = find_contained_terms(
        *(
            table(spark, "term string", list(zip(terms)))
            for terms in (vocabulary, search_terms)
        )
    )
    expected = [
        (a, b)
        for a in vocabulary
        for b in search_terms
        if b in a and (" " in a) == (" " in b)
    ]
    assert rows(matches_df, "term", "inner") == sorted(expected) and any(
        " " in b for _, b in expected
    )
