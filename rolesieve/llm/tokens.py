"""Tokenization of texts into pieces that fit a training sequence."""

import os
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from rolesieve.llm.documents import rows_to_batch, doc_id, split_batches, text_or_empty
from rolesieve.llm.words import Spelling, find_word_boundaries
from rolesieve.session import broadcast, get_shuffle_partitions

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "loss_tokens": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

_NUMBERED_PIECE_SCHEMA = PIECE_SCHEMA.append(pa.field("copy", pa.int64()))
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
_CACHE_BYTES = 64 << 20
_TEXT_BYTES_PER_BATCH = 5 << 20
_WORD_BATCH_SIZE = 256
_MAX_COUNTED_PIECES = 500_000
_TOKENIZER_TEST_TEXT = (
    "It's  a test:\n\n 12 3.45 ,  na\xefve \u0301 ΟΔΟΣ 語?! a.\nb, \t x Caf\xe9, d\ne "
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Wraps a ``tokenizers`` definition file and the EOS token id that ends every document.

    The definition is serialized with the job, so executors need no local copy. With
    ``plain_specials``, special token strings are encoded as ordinary text, so a document cannot
    inject an EOS token.

    Most tokenizers never merge across the space before a word or the punctuation after it. If a
    test string confirms this, each distinct word is encoded only once. Recently encoded words are
    cached in a size-bounded Arrow table. Uncached words containing only letters are converted with
    ``Spelling`` and passed directly to the tokenizer's model.
    """

    def __init__(self, path: str, end_id: int, plain_specials: bool = True):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.plain_specials = plain_specials
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._cache: deque[pa.RecordBatch] = deque()
        self._spelling = Spelling.of(self._tokenizer)

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        sample = pa.array(
            [_TOKENIZER_TEST_TEXT + " ".join(token.content for token in added_tokens)]
        )
        self._by_word = True
        self._by_word = self.encode(sample) == self._tokenise(sample).to_pylist()
        self._cache.clear()

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, without EOS, as the raw bytes of a ``dtype`` array."""
        words, text_bounds = self._words(texts)
        if not len(words):
            return [b""] * len(texts)
        dict_array = words.dictionary_encode()
        data, offsets = _bytes_and_offsets(
            self._ids(dict_array.dictionary).take(dict_array.indices)
        )
        return [
            data[start:end].tobytes() for start, end in pairwise(offsets[text_bounds])
        ]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading space, and the word offsets delimiting each text."""
        data, offsets = _bytes_and_offsets(texts.cast(pa.large_binary()))
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[offsets] = True
        if self._by_word:
            is_boundary[find_word_boundaries(data, self._spelling.letters)] = True
        boundaries = np.flatnonzero(is_boundary)
        return _binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _ids(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, caching misses and evicting the oldest entries."""
        cache = pa.Table.from_batches(self._cache, _WORD_CACHE_SCHEMA)
        word_indices = pc.index_in(cache["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        is_plain = (
            self._spelling.is_plain(words.take(misses).cast(pa.large_string()))
            & self._by_word
        )
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        new_ids = pa.concat_arrays(
            [self._tokenise_plain(plain_words), self._tokenise(other_words)]
        )
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        all_ids = pa.concat_arrays(
            [*cache["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )

        if len(misses):
            self._cache.append(
                pa.record_batch(
                    [words.take(misses), new_ids], schema=_WORD_CACHE_SCHEMA
                )
            )
        while sum(batch.nbytes for batch in self._cache) > _CACHE_BYTES:
            self._cache.popleft()
        return all_ids.take(np.argsort(np.concatenate([hits, misses])))

    def _tokenise(self, words: pa.Array) -> pa.Array:
        ids, counts = [np.empty(0, self.dtype)], [[0]]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = (
                words[start : start + _WORD_BATCH_SIZE]
                .cast(pa.large_string())
                .to_pylist()
            )
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self.dtype))
            counts.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            )
        offsets = np.concatenate(counts).cumsum() * self.dtype.itemsize
        return _binary_array(np.concatenate(ids), offsets)

    def _tokenise_plain(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in map(
            self._spelling.spell, words.cast(pa.large_string()).to_pylist()
        ):
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        return _binary_array(
            np.array(ids, self.dtype), np.array(offsets) * self.dtype.itemsize
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.plain_specials
        return tokenizer


def tokenize_into_pools(
    docs: DataFrame,
    encoder: Encoder,
    max_tokens: int,
    max_loss_tokens: int,
    pool_size: int,
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenize each row, split it only if it exceeds a token limit, and assign pieces to pools.

    A document consists of its prompt (if ``prompt_col`` is set), its text and the EOS token. Prompt
    tokens are excluded from the loss, so ``loss_tokens`` counts the trailing tokens of a piece. A
    ``pool`` holds up to roughly ``pool_size`` pieces. Pools are assigned by hashing the document
    id, offset and tokens, so they are independent of partitioning and a very long document spreads
    over many pools. Only duplicates are salted with their partition id and occurrence number, so
    that they spread too.
    """
    input_df = docs.select(
        doc_id().alias("doc_id"),
        (text_or_empty(prompt_col) if prompt_col else F.lit("")).alias("prompt"),
        text_or_empty().alias("text"),
    )
    encoder_bc = broadcast(docs.sparkSession, encoder)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        partition_id = TaskContext.get().partitionId()

        def add_salt(piece: tuple) -> tuple:
            counts[key := hash(piece)] += 1
            return *piece, (
                None if counts[key] == 1 else partition_id << 32 | counts[key]
            )

        for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
            if len(counts) > _MAX_COUNTED_PIECES:
                counts.clear()
            pieces = _split_into_pieces(
                batch, encoder_bc.value, max_tokens, max_loss_tokens
            )
            yield rows_to_batch(map(add_salt, pieces), _NUMBERED_PIECE_SCHEMA)

    n_bytes = F.octet_length("prompt").cast("long") + F.octet_length("text")
    max_pieces = F.floor(n_bytes / min(max_tokens, max_loss_tokens)) + 1
    n_pools = (input_df.agg(F.sum(max_pieces)).first()[0] or 0) // pool_size + 1
    pool_id = F.pmod(F.xxhash64("doc_id", "start", "ids", "copy"), F.lit(n_pools)).cast(
        "int"
    )
    pieces = input_df.mapInArrow(
        tokenize_partition, from_arrow_schema(_NUMBERED_PIECE_SCHEMA)
    ).withColumn("pool", pool_id)
    # Pools are similar in size, so round-robin assignment balances tasks better than hashing.
    return pieces.drop("copy").repartitionById(
        get_shuffle_partitions(docs.sparkSession), "pool"
    )


def sort_longest_first(pool: pa.Table) -> pa.Table:
    """Sort a pool's pieces by descending length, breaking ties deterministically."""
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "start", "loss_tokens", "ids")
    ]
    return pool.sort_by([("length", "descending"), *tiebreakers])


def _split_into_pieces(
    batch: pa.RecordBatch, encoder: Encoder, max_tokens: int, max_loss_tokens: int
) -> Iterator[tuple]:
    itemsize = encoder.dtype.itemsize
    eos = np.array([encoder.end_id], encoder.dtype).tobytes()
    prompts = encoder.encode(batch["prompt"])
    texts = encoder.encode(batch["text"])
    for key, prompt, text in zip(
        batch["doc_id"].to_pylist(), prompts, texts, strict=True
    ):
        ids, start = prompt + text + eos, 0
        n_tokens = len(ids) // itemsize
        while start < n_tokens:
            prompt_remaining = max(len(prompt) // itemsize - start, 0)
            length = min(
                n_tokens - start, max_tokens, prompt_remaining + max_loss_tokens
            )
            piece = ids[start * itemsize : (start + length) * itemsize]
            yield key, start, length, max(length - prompt_remaining, 0), n_tokens, piece
            start += length


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _bytes_and_offsets(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
