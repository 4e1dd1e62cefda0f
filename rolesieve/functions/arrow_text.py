"""Search and tokenise batches of long texts within a task using Arrow string kernels.

Nearly every description contains a non-ASCII character, which puts Spark's ``lower`` on its slow
path, and Spark scans each text once per keyword. These kernels are several times faster, including
the transfer to Python. Matching a few terms in a short text does not justify that overhead and is
done in the JVM.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rolesieve.functions.expressions import ColumnOrName
from rolesieve.functions.text import or_empty

# A single regex can match this many terms at the cost of matching one.
TERMS_PER_PATTERN = 256

# Tokenising uses dozens of times the input size in memory, and workers do not release it.
BYTES_PER_SLICE = 1 << 20

# Whitespace other than the plain space, in Arrow's regex syntax (RE2).
_NON_SPACE_WHITESPACE = r"\t-\r\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Translation table that maps ASCII bytes other than spaces and word characters to newlines.
_DELIMITER_TO_NEWLINE = re.sub(rb"[^ \w\x80-\xff]", b"\n", bytes(range(256)))


class Found(NamedTuple):
    """Term matches in a batch: the text at index ``rows[i]`` contains ``terms[ids[i]]``."""

    terms: pa.Array
    rows: np.ndarray
    ids: np.ndarray

    def among(self, vocabulary: pa.Array) -> "Found":
        """Keep only terms in ``vocabulary`` and remap their ids to vocabulary indices."""
        ids = pc.index_in(self.terms, vocabulary).fill_null(-1).to_numpy()[self.ids]
        matched_indices = np.flatnonzero(ids >= 0)
        return Found(vocabulary, self.rows[matched_indices], ids[matched_indices])

    def tally(self) -> tuple["Found", np.ndarray]:
        """Return the distinct (text, term) pairs, sorted by row and term id, and their counts."""
        n_terms = len(self.terms)
        flat_indices, counts = np.unique(
            self.rows * n_terms + self.ids, return_counts=True
        )
        return Found(self.terms, *np.divmod(flat_indices, n_terms)), counts

    def offsets(self, n_texts: int) -> np.ndarray:
        """Return each text's start offset and the final end offset. Requires ``tally`` order."""
        return np.searchsorted(self.rows, np.arange(n_texts + 1))


def sanitize_text(text: ColumnOrName) -> Column:
    """Convert a text column to non-null, valid UTF-8, as the Arrow kernels require."""
    return F.make_valid_utf8(or_empty(text))


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Slice a batch between texts. Each slice fits ``BYTES_PER_SLICE``, excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    start_offsets = np.cumsum(sizes) - sizes
    split_indices = np.flatnonzero(np.diff(start_offsets // BYTES_PER_SLICE)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def to_lowercase(texts: pa.Array) -> pa.Array:
    """Lowercase texts using full Unicode case mapping."""
    # Arrow maps letters one to one, which is wrong for the dotted capital I and a final sigma.
    needs_fallback = pc.match_substring_regex(texts, "[İΣ]")
    replacements = [text.lower() for text in texts.filter(needs_fallback).to_pylist()]
    return pc.replace_with_mask(
        pc.utf8_lower(texts), needs_fallback, pa.array(replacements, texts.type)
    )


def normalize_whitespace_and_pad(texts: pa.Array) -> pa.Array:
    """Collapse whitespace to single spaces and pad each text with exactly one space at each end."""
    normalized = pc.replace_substring_regex(
        texts, f"[ {_NON_SPACE_WHITESPACE}]{{2,}}|[{_NON_SPACE_WHITESPACE}]", " "
    )
    return pc.binary_join_element_wise(
        "", pc.ascii_trim(normalized, " ").cast(pa.string()), "", " "
    )


def build_terms_pattern(terms: Sequence[str]) -> str:
    """Build a regex that matches any of the terms literally."""
    return "|".join(map(re.escape, terms))


def has_any(texts: pa.Array, terms: Sequence[str]) -> pa.Array:
    """Return whether each text contains at least one of the terms as a substring."""
    has_match = pa.repeat(False, len(texts))
    for start in range(0, len(terms), TERMS_PER_PATTERN):
        pattern = build_terms_pattern(terms[start : start + TERMS_PER_PATTERN])
        has_match = pc.or_(has_match, pc.match_substring_regex(texts, pattern))
    return has_match


def find_keywords(texts: pa.Array, terms: Sequence[str]) -> Found:
    """Find the terms each text contains as substrings, deduplicated and sorted by ``tally``.

    Terms are tested in groups, and only texts that match a group are tested against its subgroups.
    """

    def search(
        candidates: pa.Array, rows: np.ndarray, ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        has_match = has_any(candidates, [terms[term_id] for term_id in ids])
        rows = rows[has_match.to_numpy(zero_copy_only=False)]
        if len(ids) == 1:
            yield np.array([rows, ids.repeat(len(rows))])
        elif len(rows):
            candidates = candidates.filter(has_match)
            for subgroup_ids in np.array_split(ids, 4):
                yield from search(candidates, rows, subgroup_ids)

    hits = search(texts, np.arange(len(texts)), np.arange(len(terms)))
    matches = Found(
        pa.array(terms, pa.string()), *np.hstack([np.empty((2, 0), int), *hits])
    )
    return matches.tally()[0]


def find_words(texts: pa.Array, stop_words: Sequence[str]) -> Found:
    """Tokenise texts into lowercase words, preserving order and removing stop words.

    A word is a sequence of two or more letters, numbers or underscores, in any script.
    """
    tokens = _flatten_term_lists(
        pc.ascii_split_whitespace(_mark_clause_boundaries(texts))
    )
    is_stop_word = pc.is_in(tokens.terms, pa.array(stop_words, pa.string()))
    is_word = pc.greater(pc.utf8_length(tokens.terms), 1)
    return tokens.among(tokens.terms.filter(pc.and_not(is_word, is_stop_word)))


def extract_bigrams(words: Found) -> Found:
    """Return each pair of consecutive words within a text, joined by a space."""
    n_words = len(words.terms)
    is_same_text = words.rows[:-1] == words.rows[1:]
    bigram_codes = words.ids[:-1].astype(np.int64) * n_words + words.ids[1:]
    encoded = pa.array(bigram_codes[is_same_text]).dictionary_encode()
    first, second = map(
        words.terms.take, np.divmod(encoded.dictionary.to_numpy(), n_words)
    )
    bigrams = pc.binary_join_element_wise(first, second, " ")
    return Found(bigrams, words.rows[1:][is_same_text], encoded.indices.to_numpy())


def find_terms(texts: pa.Array, stop_words: Sequence[str]) -> Found:
    """Return all unigram and bigram occurrences, which the classifiers use as features."""
    return _with_bigrams(find_words(texts, stop_words))


def find_wording(texts: pa.Array) -> Found:
    """Find candidate keywords: all words, and word pairs separated by exactly one space."""
    clauses = pc.split_pattern(_mark_clause_boundaries(texts), "\n")
    ngrams = _with_bigrams(
        _flatten_term_lists(pc.split_pattern(clauses.flatten(), " "))
    )
    is_candidate = pc.match_substring_regex(ngrams.terms, "^[^ ]{2,}( [^ ]{2,})?$")
    candidates = ngrams.among(ngrams.terms.filter(is_candidate))
    return candidates._replace(
        rows=pc.list_parent_indices(clauses).to_numpy()[candidates.rows]
    )


def _mark_clause_boundaries(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace everything except word characters and spaces with newlines."""
    delimited = pc.replace_substring_regex(
        to_lowercase(texts), r"[^\x00-\x7f\pL\pN]+", "\n"
    )
    _, offsets, data = delimited.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(_DELIMITER_TO_NEWLINE))
    return pa.Array.from_buffers(delimited.type, len(delimited), [None, offsets, data])


def _flatten_term_lists(term_lists: pa.Array) -> Found:
    encoded = term_lists.flatten().dictionary_encode()
    rows = pc.list_parent_indices(term_lists).to_numpy()
    return Found(encoded.dictionary.cast(pa.string()), rows, encoded.indices.to_numpy())


def _with_bigrams(words: Found) -> Found:
    bigrams = extract_bigrams(words)
    return Found(
        pa.concat_arrays([words.terms, bigrams.terms]),
        np.concatenate([words.rows, bigrams.rows]),
        np.concatenate([words.ids, bigrams.ids + len(words.terms)]),
    )
