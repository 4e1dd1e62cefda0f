"""Word vectors trained with random indexing (Kanerva et al., 2000; Sahlgren et al., 2008).

Each word has a sparse index vector of +1 and -1 entries derived from its hash. Its context vector
is the sum of its neighbours' index vectors across the corpus, rotated by their relative position.
The sums are integers, so the result does not depend on how the corpus is partitioned.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolesieve.llm.documents import split_batches, text_or_empty
from rolesieve.llm.hashing import RollingHash, mix_bits

TEXT_BYTES_PER_BATCH = 1 << 19

_SPACE, _LETTER, _MARK = range(3)
_BYTE_KINDS = np.array(
    [
        (
            _SPACE
            if byte <= 32
            else _LETTER if byte > 127 or chr(byte).isalnum() else _MARK
        )
        for byte in range(256)
    ],
    dtype=np.int8,
)


@dataclass(frozen=True)
class IndexingSettings:
    """Vector dimensions, nonzero entries per index vector, and context window size on each side.

    Words are hashed into ``2 ** slot_bits`` slots, and colliding words share a context vector. No
    word is ever dropped or out of vocabulary, and the table size is independent of the corpus.
    """

    dimensions: int = 64
    nonzeros: int = 4
    window: int = 2
    slot_bits: int = 15


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, in order, and the index of the text it belongs to.

    A word is a run of letters, digits and non-ASCII characters, or a run of ASCII punctuation.
    Case is preserved, because all-caps words and stray symbols are useful signals.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b" ".join(encoded), np.uint8)
    kinds = _BYTE_KINDS[data]
    boundaries = np.flatnonzero(np.diff(kinds, prepend=np.int8(-1), append=np.int8(-1)))
    is_word = kinds[boundaries[:-1]] != _SPACE
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    return RollingHash(data).spans(starts, ends), np.searchsorted(
        text_ends, starts, side="right"
    )


def index_entry(
    hashes: np.ndarray, entry: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dimension and sign of the given nonzero entry in each word's index vector."""
    random_bits = (mix_bits(hashes + np.uint64(entry)) >> np.uint64(32)).astype(
        np.int64
    )
    return (random_bits >> 1) % dimensions, (random_bits & 1) * 2 - 1


def get_word_slots(hashes: np.ndarray, settings: IndexingSettings) -> np.ndarray:
    return (hashes >> np.uint64(64 - settings.slot_bits)).astype(np.int64)


@dataclass(frozen=True)
class WordVectors:
    """One unit vector per hash slot, or a zero vector if none of its words had a neighbour."""

    table: np.ndarray
    settings: IndexingSettings

    @property
    def pooled_width(self) -> int:
        return 2 * self.settings.dimensions + 3

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's word vector mean and standard deviation, plus three count features.

        The counts help detect repetitive text. They are the log-scaled word count, number of
        distinct slots, and mean frequency of a word's slot within the text.
        """
        hashes, rows = hash_words(texts)
        n_slots, dimensions = self.table.shape
        keys, counts = np.unique(
            rows * n_slots + get_word_slots(hashes, self.settings), return_counts=True
        )
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * n_slots)
        slots = keys % n_slots
        counts = counts.astype(np.float64)

        sums, squares = np.zeros((2, len(texts), dimensions))
        for row, (start, end) in enumerate(pairwise(bounds)):
            vectors = self.table[slots[start:end]].astype(np.float64)
            sums[row], squares[row] = (
                counts[start:end] @ vectors,
                counts[start:end] @ vectors**2,
            )
        n_words = np.bincount(rows, minlength=len(texts))[:, None]
        mean = sums / n_words.clip(1)
        mean_square = squares / n_words.clip(1)
        std = np.sqrt((mean_square - mean**2).clip(0))
        mean_freq = np.bincount(keys // n_slots, counts**2, len(texts))[
            :, None
        ] / n_words.clip(1)
        count_features = np.log1p(
            np.hstack([n_words, np.diff(bounds)[:, None], mean_freq])
        )
        return np.hstack([mean, std, count_features]).astype(np.float32)


def compute_context_sums(docs: DataFrame, settings: IndexingSettings) -> np.ndarray:
    """Sum neighbouring index vectors per slot, with the neighbour count in the last column.

    Each task pre-aggregates into a fixed-size table, which bounds its shuffle output.
    """
    names = [f"sum_{column}" for column in range(settings.dimensions + 1)]
    accumulate_fn = partial(_accumulate_contexts, names=names, settings=settings)
    schema = ", ".join(f"{name} long" for name in ("slot", *names))
    partial_sums = docs.select(text_or_empty().alias("text")).mapInArrow(
        accumulate_fn, schema
    )
    totals = (
        partial_sums.groupBy("slot")
        .agg(F.array(*map(F.sum, names)).alias("sums"))
        .toArrow()
    )
    table = np.zeros((1 << settings.slot_bits, len(names)), dtype=np.int64)
    values = totals["sums"].combine_chunks().flatten().to_numpy()
    table[totals["slot"].to_numpy()] = values.reshape(-1, len(names))
    return table


def fit_word_vectors(
    docs: DataFrame, settings: IndexingSettings = IndexingSettings()
) -> WordVectors:
    """Fit word vectors on ``text``. Null and empty texts are ignored; duplicates count each time.

    The sums are centred on the corpus-wide mean neighbour vector. Otherwise all word vectors would
    be similar, since every word co-occurs with the most frequent ones.
    """
    table = compute_context_sums(docs, settings)
    sums, n_neighbours = table[:, :-1], table[:, -1:]
    centred = sums - n_neighbours * (sums.sum(axis=0) / max(n_neighbours.sum(), 1))
    norms = np.linalg.norm(centred, axis=1, keepdims=True)
    return WordVectors((centred / norms.clip(1e-3)).astype(np.float32), settings)


def _accumulate_contexts(
    batches: Iterable[pa.RecordBatch], names: list[str], settings: IndexingSettings
) -> Iterator[pa.RecordBatch]:
    table = np.zeros((1 << settings.slot_bits, len(names)), dtype=np.int64)
    flat_table = table.reshape(-1)
    dimensions = settings.dimensions
    for batch in split_batches(batches, TEXT_BYTES_PER_BATCH):
        hashes, rows = hash_words(batch["text"])
        slot_offsets = get_word_slots(hashes, settings) * len(names)
        entries = [
            index_entry(hashes, entry, dimensions) for entry in range(settings.nonzeros)
        ]
        for distance in range(1, settings.window + 1):
            left = np.flatnonzero(rows[:-distance] == rows[distance:])
            for target, shift in ((left, distance), (left + distance, -distance)):
                target_offsets = slot_offsets[target]
                context = target + shift
                rotation = np.roll(np.arange(dimensions), -shift)
                np.add.at(flat_table, target_offsets + dimensions, 1)
                for dims, signs in entries:
                    np.add.at(
                        flat_table,
                        target_offsets + rotation[dims[context]],
                        signs[context],
                    )
    used_slots = np.flatnonzero(table[:, -1])
    yield pa.record_batch(
        [used_slots, *np.ascontiguousarray(table[used_slots].T)], names=["slot", *names]
    )
