"""Case-insensitive keyword matching on text columns.

Terms are lowercase substrings, used exactly as given: they match inside words, leading and trailing
spaces are significant, and nested terms match independently. Set ``with_arrow`` for long texts or
long term lists, where ``arrow_text`` gives the same result faster than Spark's built-in functions.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rolesieve.functions.arrow_text import (
    Found,
    build_terms_pattern,
    find_keywords,
    find_wording,
    has_any,
    to_lowercase,
    sanitize_text,
)
from rolesieve.functions.expressions import ColumnOrName, literal, string_array
from rolesieve.functions.text import or_empty


class CategoryRule(NamedTuple):
    """A rule that maps a term to a category. Rules are evaluated in sort order."""

    priority: int
    category: str
    term: str


def contains_any(
    text: ColumnOrName, terms: Iterable[str], with_arrow: bool = False
) -> Column:
    """Return whether the text contains at least one of the terms."""
    terms = list(terms)
    if not with_arrow:
        return F.exists(_pair_with_terms(text, terms), _contains_term)

    @F.arrow_udf("boolean")
    def has_keyword(texts: pa.Array) -> pa.Array:
        return has_any(to_lowercase(texts), terms)

    return has_keyword(sanitize_text(text))


def find_matching_terms(
    text: ColumnOrName, terms: Iterable[str], with_arrow: bool = False
) -> Column:
    """Return an array of the distinct terms found in the text, sorted by code point."""
    terms = sorted(set(terms))
    if not with_arrow:
        return F.filter(_pair_with_terms(text, terms), _contains_term)["term"]

    @F.arrow_udf("array<string>")
    def list_keywords(texts: pa.Array) -> pa.Array:
        return _term_lists(to_lowercase(texts), terms)

    return list_keywords(sanitize_text(text))


def extract_candidate_terms(text: ColumnOrName) -> Column:
    """Return an array of the text's distinct candidate keywords (unigrams and bigrams)."""

    @F.arrow_udf("array<string>")
    def list_candidate_terms(texts: pa.Array) -> pa.Array:
        return _per_text(find_wording(texts).tally()[0], len(texts))

    return list_candidate_terms(sanitize_text(text))


def _term_lists(texts: pa.Array, terms: Sequence[str]) -> pa.Array:
    return _per_text(find_keywords(texts, terms), len(texts))


def _per_text(matches: Found, n_texts: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        matches.offsets(n_texts), matches.terms.take(matches.ids)
    )


def _pair_with_terms(text: ColumnOrName, terms: list[str]) -> Column:
    """Build (``text``, ``term``) pairs. The text is evaluated once and shared by all pairs."""
    texts = F.array_repeat(F.lower(or_empty(text)), len(terms))
    return F.arrays_zip(texts.alias("text"), string_array(terms).alias("term"))


def _contains_term(pair: Column) -> Column:
    return F.contains(pair["text"], pair["term"])


def among(matched_terms: ColumnOrName, terms: Iterable[str]) -> Column:
    """Intersect a ``find_matching_terms`` result with ``terms``, in the order of ``terms``.

    This lets several term lists share one scan of the text. Null input, such as from an outer join,
    gives an empty array.
    """
    intersection = F.array_intersect(string_array(terms), matched_terms)
    return F.when(F.array_size(matched_terms) > 0, intersection).otherwise(F.array())


def count_matching_terms(
    text: ColumnOrName, terms: Iterable[str], with_arrow: bool = False
) -> Column:
    """Count the distinct terms that occur in the text."""
    return F.size(find_matching_terms(text, terms, with_arrow))


def first_matching_category(
    matched_terms: ColumnOrName, rules: Iterable[CategoryRule], default: str
) -> Column:
    """Return the category of the first rule whose term is in a ``find_matching_terms`` result."""
    category_by_term: dict[str, str] = {}
    for rule in sorted(rules):
        category_by_term.setdefault(rule.term, rule.category)
    first_term = F.get(among(matched_terms, category_by_term), 0)
    category = F.try_element_at(
        literal(category_by_term, "map<string,string>"), first_term
    )
    return F.coalesce(category, F.lit(default))


class TextFeature(NamedTuple):
    """A feature extracted from a batch of texts, which are lowercased unless ``is_cased``."""

    data_type: str
    read: Callable[[pa.Array], pa.Array]
    is_cased: bool = False


def mention_feature(words: Sequence[str], phrases: Sequence[str] = ()) -> TextFeature:
    """Build a boolean feature matching ``words`` as whole words or ``phrases`` as substrings."""
    pattern = (
        f"{_whole_word_pattern(words)}|{build_terms_pattern(phrases)}"
        if phrases
        else _whole_word_pattern(words)
    )
    return TextFeature(
        "boolean", lambda texts: pc.match_substring_regex(texts, pattern)
    )


def word_count_feature(words: Sequence[str]) -> TextFeature:
    """Build a feature that counts case-sensitive, whole-word occurrences of ``words``."""
    pattern = _whole_word_pattern(words)
    return TextFeature(
        "int", lambda texts: pc.count_substring_regex(texts, pattern), is_cased=True
    )


def term_list_feature(terms: Iterable[str]) -> TextFeature:
    """Build a feature equivalent to ``find_matching_terms``."""
    distinct_terms = sorted(set(terms))
    return TextFeature(
        "array<string>", lambda texts: _term_lists(texts, distinct_terms)
    )


def extract_text_features(text: ColumnOrName, **features: TextFeature) -> Column:
    """Return a struct with one field per feature. The text is transferred and lowercased once."""

    @F.arrow_udf(
        ", ".join(f"{name} {feature.data_type}" for name, feature in features.items())
    )
    def compute_features(texts: pa.Array) -> pa.Array:
        lowercased = to_lowercase(texts)
        results = [
            feature.read(texts if feature.is_cased else lowercased)
            for feature in features.values()
        ]
        return pa.StructArray.from_arrays(results, list(features))

    return compute_features(sanitize_text(text))


def _whole_word_pattern(words: Sequence[str]) -> str:
    """Build a regex matching any of the words with no adjacent ASCII letter, digit or underscore."""
    return rf"\b(?:{build_terms_pattern(words)})\b"
