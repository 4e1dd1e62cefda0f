"""Tests for text cleaning, keyword matching, number parsing and tokenization."""

import random
import re
import sys
from datetime import date, datetime
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rolesieve.functions import arrow_text, keywords, numbers, text
from rolesieve.functions.keywords import CategoryRule
from tests.support import evaluate_column_function, get_query_plan, table

WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
NON_WHITESPACE_CHARS = [
    "\N{ZERO WIDTH SPACE}",
    "\N{BYTE ORDER MARK}",
    "\N{MONGOLIAN VOWEL SEPARATOR}",
    "\0",
]


def test_whitespace_definition_matches_python(spark):
    samples = [f"{c}a{c}{c}b{c}" for c in WHITESPACE_CHARS + NON_WHITESPACE_CHARS] + [
        "".join(WHITESPACE_CHARS),
        "",
    ]
    assert evaluate_column_function(spark, text.strip, samples) == [
        s.strip() for s in samples
    ]
    assert evaluate_column_function(spark, text.squeeze, samples) == [
        " ".join(s.split()) for s in samples
    ]
    assert evaluate_column_function(spark, text.is_blank, samples) == [
        not s.strip() for s in samples
    ]
    padded = arrow_text.normalize_whitespace_and_pad(pa.array(samples)).to_pylist()
    assert padded == [f" {' '.join(s.split())} " for s in samples]


def test_strip_handles_long_internal_whitespace(spark):
    sample = "a" + " " * 500_000 + "b"
    assert evaluate_column_function(spark, text.strip, [f" {sample}\n", None]) == [
        sample,
        "",
    ]


def test_separators_are_preserved_for_null_fields(spark):
    assert evaluate_column_function(
        spark, lambda c: text.model_text(c, c), [None, " A\n"]
    ) == ["|", "A | A"]
    assert evaluate_column_function(
        spark, lambda c: text.search_text(c, c, c), [None, "É"]
    ) == ["  ", "é é é"]


def test_terms_match_as_literal_untrimmed_substrings(spark):
    terms = ["genom", "genomics", "c++", ".net", " rn ", "sas"]
    texts = [
        "genomics genomics",
        "rn oncology",
        "the rn lead",
        "kansas c++",
        "anet cxx",
        "",
    ]
    assert evaluate_column_function(
        spark, lambda c: keywords.count_matching_terms(c, terms), texts
    ) == [2, 0, 1, 2, 0, 0]
    has_match = evaluate_column_function(
        spark, lambda c: keywords.contains_any(text.pad_with_spaces(c), [" rn "]), texts
    )
    assert has_match == [False, True, True, False, False, False]


def test_empty_list_matches_nothing_and_empty_term_matches_everything(spark):
    terms = ["", *(f"term{i}" for i in range(50))]
    assert evaluate_column_function(
        spark, lambda c: keywords.contains_any(c, []), ["a"]
    ) == [False]
    match_counts = evaluate_column_function(
        spark,
        lambda c: keywords.count_matching_terms(c, terms, with_arrow=True),
        ["a", ""],
    )
    assert match_counts == [1, 1]


@pytest.mark.parametrize("with_arrow", [False, True])
def test_both_matchers_agree_with_brute_force(spark, with_arrow):
    rng = random.Random(1)
    terms = ["".join(rng.choices("ab é🚀", k=rng.randint(1, 5))) for _ in range(120)]
    texts = [
        "".join(rng.choices("ab é🚀\n", k=rng.randint(0, 80))) for _ in range(200)
    ] + [None]
    matches = evaluate_column_function(
        spark, lambda c: keywords.find_matching_terms(c, terms, with_arrow), texts
    )
    assert matches == [
        sorted({term for term in terms if term in (s or "")}) for s in texts
    ]
    df = table(spark, "t string", [("a",)])
    matches_df = df.select(keywords.find_matching_terms("t", terms, with_arrow))
    assert ("ArrowEvalPython" in get_query_plan(matches_df)) == with_arrow


@pytest.mark.parametrize("with_arrow", [False, True])
def test_both_matchers_lowercase_text_like_python(spark, with_arrow):
    texts = ["ΟΔΟΣ ΣΟΦΟΣ.", "Σ", "İzmir", "\N{KELVIN SIGN}eras", "STRAẞE", "Ⱥ"]
    terms = ["ος ", "οσ", "σ", "izmir", "İzmir".lower(), "keras", "straße", "Ⱥ".lower()]
    matches = evaluate_column_function(
        spark, lambda c: keywords.find_matching_terms(c, terms, with_arrow), texts
    )
    assert matches == [
        sorted(term for term in terms if term in s.lower()) for s in texts
    ]


@pytest.mark.parametrize("with_arrow", [False, True])
@pytest.mark.parametrize("n_terms", [0, 1, 1_000])
def test_term_lists_of_any_length_match_literally(spark, with_arrow, n_terms):
    terms = [f"({i}+|\\e\n" for i in range(n_terms)]
    texts = ["a(0+|\\E\n", "(999+|\\e\n", "0", "\\e\n", None]
    expected_counts = [sum(term in (s or "").lower() for term in terms) for s in texts]
    assert (
        evaluate_column_function(
            spark, lambda c: keywords.count_matching_terms(c, terms, with_arrow), texts
        )
        == expected_counts
    )
    has_match = evaluate_column_function(
        spark, lambda c: keywords.contains_any(c, terms, with_arrow), texts
    )
    assert has_match == list(map(bool, expected_counts))


def test_keyword_search_handles_invalid_utf8(spark):
    def search(column):
        # Prepend a synthetic byte that is invalid in UTF-8.
        malformed_text = F.concat(F.unhex(F.lit("ff")).cast("string"), column)
        return keywords.contains_any(malformed_text, ["gmp"], with_arrow=True)

    assert evaluate_column_function(spark, search, ["GMP", "other"]) == [True, False]


def test_first_matching_category_orders_by_priority_then_category(spark):
    rules = [
        CategoryRule(2, "b", "x"),
        CategoryRule(2, "B", "y"),
        CategoryRule(1, "c", "z"),
    ]

    def categorize(column):
        return keywords.first_matching_category(
            keywords.find_matching_terms(column, "xyz"), rules, "other"
        )

    assert evaluate_column_function(spark, categorize, ["x", "xy", "xyz", ""]) == [
        "b",
        "B",
        "c",
        "other",
    ]


def test_whole_word_matching_uses_ascii_word_boundaries(spark):
    texts = ["IND/NDA", "IND NDA IND", "AGENDA Ind.", "IND_ 2IND", "éINDé"]
    features = {
        "n": keywords.word_count_feature(["IND", "NDA"]),
        "found": keywords.mention_feature(["nda"], phrases=["2in"]),
    }
    results = evaluate_column_function(
        spark, lambda c: keywords.extract_text_features(c, **features), texts
    )
    assert [result.n for result in results] == [2, 3, 0, 0, 1]
    assert [result.found for result in results] == [True, True, False, True, False]


def test_number_parsing_requires_full_match(spark):
    ids = {"12": 12, "012.0": 12, "9" * 18: int("9" * 18)}
    ids |= dict.fromkeys(["9" * 19, "12.00", " 12", "12\n", "-1", "1e3", "٣", "", None])
    assert evaluate_column_function(spark, numbers.whole_number, list(ids)) == list(
        ids.values()
    )
    decimals = {"0.90": 0.9, "3": 3.0} | dict.fromkeys(
        [".5", "5.", "NaN", "1e3", "0.9\n", None]
    )
    assert evaluate_column_function(
        spark, numbers.decimal_number, list(decimals)
    ) == list(decimals.values())


def test_drop_point_zero_with_and_without_allowlist(spark):
    codes = ["2.0", "10.05", "4.0"]
    assert evaluate_column_function(spark, numbers.drop_point_zero, codes) == [
        "2",
        "105",
        "4",
    ]
    normalized = evaluate_column_function(
        spark, lambda c: numbers.drop_point_zero(c, only="0123"), codes
    )
    assert normalized == ["2", "10.05", "4.0"]


def test_time_functions_ignore_session_time_zone(spark):
    millis = ["1711929599999.0", "1711929600000", "unknown"]
    days = evaluate_column_function(
        spark, lambda c: numbers.utc_date(numbers.epoch_millis(c)), millis
    )
    assert days == [date(2024, 3, 31), date(2024, 4, 1), None]
    hours = evaluate_column_function(
        spark, numbers.clock_hour, [datetime(2024, 3, 10, 2, 59)], "timestamp_ntz"
    )
    assert hours == [datetime(2024, 3, 10, 2)]


def test_percent_and_count_formatting_matches_python(spark):
    percentages = [step / 20 for step in range(2001)]
    formatted = evaluate_column_function(
        spark, numbers.format_percent, percentages, "double"
    )
    assert formatted == [f"{percentage:.1f}%" for percentage in percentages]
    assert evaluate_column_function(
        spark, numbers.format_count, [0, 1234567], "bigint"
    ) == ["0", "1,234,567"]


def find_matches_per_text(tokenize, texts, *args) -> list[list[str]]:
    matches = tokenize(pa.array(["not in the slice", *texts])[1:], *args)
    terms_per_text = [[] for _ in texts]
    for row, term in zip(
        matches.rows, matches.terms.take(matches.ids).to_pylist(), strict=True
    ):
        terms_per_text[row].append(term)
    return terms_per_text


@pytest.fixture(scope="module")
def scripts() -> list[str]:
    rng = random.Random(2)
    alphabet = "aZ9_   -.\tÉßΣİ研д½🚀𝒜\N{COMBINING ACUTE ACCENT}\N{ZERO WIDTH SPACE}"
    return ["".join(rng.choices(alphabet, k=30)) for _ in range(300)]


def test_bigrams_span_stop_words_and_punctuation():
    matches = find_matches_per_text(
        arrow_text.find_terms, ["Run THE x lab, café_2", "ab", ""], ["the"]
    )
    assert matches == [["run", "lab", "café_2", "run lab", "lab café_2"], ["ab"], []]
    assert find_matches_per_text(arrow_text.find_terms, ["", ""], []) == [[], []]


def test_tokenization_matches_unicode_word_regex(scripts):
    expected = [re.findall(r"\w\w+", s.lower()) for s in scripts]
    assert find_matches_per_text(arrow_text.find_words, scripts, []) == expected
    expected_with_bigrams = [
        [*words, *map(" ".join, pairwise(words))] for words in expected
    ]
    assert (
        find_matches_per_text(arrow_text.find_terms, scripts, [])
        == expected_with_bigrams
    )


def test_find_wording_returns_only_literal_words_and_bigrams(scripts):
    bigram_pattern = r"(?<!\w)(?=(\w\w+ \w\w+))"
    lowercased = map(str.lower, scripts)
    expected = [
        re.findall(r"\w\w+", s) + re.findall(bigram_pattern, s) for s in lowercased
    ]
    assert find_matches_per_text(arrow_text.find_wording, scripts) == expected
