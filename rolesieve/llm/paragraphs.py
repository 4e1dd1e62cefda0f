"""Split a batch of texts into paragraphs and sliding word windows for passage deduplication."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rolesieve.functions.arrow_text import to_lowercase
from rolesieve.llm.hashing import RollingHash

_WORD = re.compile(r"\S+")


@dataclass(frozen=True)
class PassageSettings:
    """Settings for duplicate passage detection. Words are lowercased before comparison.

    Paragraphs of at least ``min_words`` words are near-duplicates if their Jaccard similarity over
    shingles of ``shingle_words`` words reaches ``threshold``. ``recall`` is the LSH collision
    probability at that similarity. A near-duplicate line is removed entirely; any other paragraph
    is removed from its first shared shingle to its last. Exact duplicates of at least ``min_words``
    words are always detected and removed entirely. Shingles of ``anchor_words`` words are only used
    to find candidates for exact matching.
    """

    min_words: int = 50
    anchor_words: int = 40
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    max_hashes: int = 64
    tile_size: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.anchor_words <= self.min_words:
            raise ValueError("Needs 0 < shingle_words <= anchor_words <= min_words")


class Paragraphs(NamedTuple):
    """Paragraph word ranges and their hashes. Kind 0 is line-based; kind 1 is content-defined."""

    digests: np.ndarray
    kinds: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor: their anchors, hashes and word ranges."""

    anchors: np.ndarray
    digests: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


class Passages:
    """Lowercased words indexed across a batch of texts. ``rows`` maps each word to its text."""

    def __init__(self, texts: pa.Array, settings: PassageSettings):
        self.settings = settings
        lines = pc.split_pattern(to_lowercase(texts), "\n")
        tokens = pc.utf8_split_whitespace(lines.flatten())
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        self._words = tokens.flatten().filter(is_word)
        self._first_lines = lines.offsets.to_numpy()
        self._line_bounds = np.append(0, is_word.cumsum())[tokens.offsets.to_numpy()]
        self.bounds = self._line_bounds[self._first_lines]
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self._n_left = self.bounds[1:][self.rows] - np.arange(len(self.rows))
        self._rolling = RollingHash.of_words(self._words)

    @cached_property
    def shingles(self) -> np.ndarray:
        """The 32-bit hash of the shingle starting at each word, or the max uint32 if none fits."""
        width = self.settings.shingle_words
        hashes = np.empty(len(self.rows), dtype=np.uint32)
        hashes[: max(len(hashes) - width + 1, 0)] = self._rolling.runs(width)
        hashes[self._n_left < width] = np.iinfo(np.uint32).max
        return hashes

    @cached_property
    def paragraphs(self) -> Paragraphs:
        """Line-based and content-defined paragraphs, sorted by start index."""
        by_lines = self._by_lines()
        by_content = self._by_content()
        starts, ends = np.hstack([by_lines, by_content])
        kinds = (np.arange(len(starts)) >= by_lines.shape[1]).astype(np.int64)
        digests = self.digests(starts, ends) ^ kinds
        order = np.argsort(starts, kind="stable")
        return Paragraphs(digests[order], kinds[order], starts[order], ends[order])

    @cached_property
    def runs(self) -> Runs:
        """Windows of ``min_words``, grouped into runs by anchor (minimum long-shingle hash)."""
        min_words = self.settings.min_words
        width = self.settings.anchor_words
        starts = np.flatnonzero(self._n_left >= min_words)
        anchors = running_minimum(
            self._rolling.runs(width).view(np.int64), min_words - width + 1
        )[starts]
        is_new_run = np.ones(len(starts), dtype=bool)
        is_new_run[1:] = (anchors[1:] != anchors[:-1]) | (
            np.diff(self.rows[starts]) > 0
        )
        run_starts = starts[is_new_run]
        run_ends = starts[np.roll(is_new_run, -1)] + min_words
        return Runs(
            anchors[is_new_run],
            self.digests(run_starts, run_ends),
            run_starts,
            run_ends,
        )

    def stretches(
        self, run_mask: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of each window in the selected runs (all by default)."""
        min_words = self.settings.min_words
        starts = _concat_ranges(
            self.runs.firsts[run_mask], self.runs.ends[run_mask] - min_words + 1
        )
        return self.digests(starts, starts + min_words), starts

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._rolling.spans(starts, ends).view(np.int64)

    def wordings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each range as a space-separated string."""
        words = self._words.take(_concat_ranges(starts, ends)).cast(pa.string())
        offsets = np.append(0, np.cumsum(ends - starts))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")

    def is_line(self, start: int, end: int) -> bool:
        next_line = np.searchsorted(self._line_bounds, start, side="right")
        return tuple(self._line_bounds[next_line - 1 : next_line + 1]) == (start, end)

    def _by_lines(self) -> np.ndarray:
        line_sizes = np.diff(self._line_bounds).tolist()
        min_words = self.settings.min_words
        ranges = [
            (offset + start, offset + end)
            for offset, (start_line, end_line) in zip(
                self.bounds.tolist(), pairwise(self._first_lines)
            )
            for start, end in join_lines(line_sizes[start_line:end_line], min_words)
        ]
        return np.array(ranges, dtype=np.int64).reshape(-1, 2).T

    def _by_content(self) -> np.ndarray:
        """Return content-defined chunks of at least ``min_words``, averaging about twice that.

        A chunk starts where a shingle has the minimum hash within ``min_words`` on both sides, so
        copies of a passage get the same boundaries regardless of line wrapping or surrounding text.
        """
        min_words = self.settings.min_words
        minima = running_minimum(self.shingles, min_words)
        hashes = self.shingles[min_words : len(minima)]
        splits = (
            np.flatnonzero(
                (hashes < minima[: len(hashes)]) & (hashes <= minima[min_words:])
            )
            + min_words
        )
        is_valid = (self._n_left[splits] >= min_words) & (
            self.rows[splits - min_words] == self.rows[splits]
        )
        bounds = np.union1d(splits[is_valid], self.bounds)
        return np.stack([bounds[:-1], bounds[1:]])[:, np.diff(bounds) >= min_words]


def join_lines(line_sizes: Sequence[int], min_words: int) -> Iterator[tuple[int, int]]:
    """Yield the word range of each line, or group of shorter lines, with at least ``min_words``.

    A blank line ends a group, unless that would leave too few words on either side.
    """
    end = 0
    for is_long, group in groupby(line_sizes, lambda size: size >= min_words):
        start, sizes = end, list(group)
        group_end = end + sum(sizes)
        for size in sizes:
            end += size
            can_split = (
                end == group_end
                or (is_long or not size)
                and group_end - end >= min_words
            )
            if can_split and end - start >= min_words:
                yield start, end
                start = end


def without_words(text: str, gone: np.ndarray) -> tuple[str, list[tuple[int, int]]]:
    """Remove the words flagged in ``gone`` and return the new text and removed code point spans.

    Of the whitespace on either side of a removed span, the side with more line breaks is kept.
    """
    if not gone.any():
        return text, []
    if gone.all():
        return "", [(0, len(text))]
    matches = list(_WORD.finditer(text))

    def to_char_span(start_word: int, end_word: int) -> tuple[int, int]:
        start = matches[start_word].start()
        stop = matches[end_word - 1].end()
        prev_end = matches[start_word - 1].end() if start_word else 0
        if end_word == len(matches):
            return prev_end, len(text)
        next_start = matches[end_word].start()
        if start_word and text.count("\n", stop, next_start) > text.count(
            "\n", prev_end, start
        ):
            return prev_end, stop
        return start, next_start

    word_ranges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(
        -1, 2
    )
    spans = [to_char_span(start, end) for start, end in word_ranges]
    bounds = [0, *chain.from_iterable(spans), len(text)]
    return "".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])), spans


def running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width``, by repeatedly doubling the window."""
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Expand half-open ranges into one concatenated array of indices."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(ends - sizes.cumsum(), sizes)
