"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed TF-IDF weights over the whole text. The model is trained with FTRL-Proximal
(McMahan et al., 2013), whose L1 penalty keeps most weights at exactly zero. Probabilities are then
calibrated with temperature scaling (Guo et al., 2017).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rolesieve.llm.calibration import fit_temperature, softmax
from rolesieve.llm.documents import split_batches, text_or_empty
from rolesieve.operators.frames import (
    collect_at_most,
    create_literal_df,
    unique_column_name,
)
from rolesieve.session import broadcast

UNDETERMINED = "und"
CALIBRATE_EVERY = 10

_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXT_BYTES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LanguageSettings:
    """Feature extraction settings, FTRL hyperparameters and training sample limits.

    Document frequencies are always computed from all labelled rows. The weights and temperature
    are fitted on a hash-based sample of at most ``rows_per_language`` distinct texts per language.
    Training fails if there are more than ``max_languages`` labels.
    """

    max_ngram: int = 3
    hash_bits: int = 18
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 3
    rows_per_language: int = 5000
    rows_per_learner: int = 2000
    max_languages: int = 256


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format, with row ``i`` stored at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries`` by row. Texts are padded, so no row is empty."""
        return np.add.reduceat(entries, self.bounds[:-1])


def count_ngrams(texts: pa.Array, settings: LanguageSettings) -> SparseRows:
    """Count the hashed code point n-grams in each text after lower-casing and padding."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    key_type = np.min_scalar_type(max(len(padded) << settings.hash_bits, 1 << 31))
    row_keys = np.arange(len(padded) + 1, dtype=key_type) << settings.hash_bits
    char_row_keys = np.repeat(row_keys[:-1], [len(text) for text in padded])

    hashes = np.ones(len(code_points) + 1, dtype=np.uint32)
    keys = []
    for offset in range(settings.max_ngram):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _MULTIPLIER
        hashes ^= hashes >> 15
        start_row_keys = char_row_keys[: len(hashes)]
        features = hashes * _MULTIPLIER >> (32 - settings.hash_bits)
        keys.append(
            (start_row_keys | features)[start_row_keys == char_row_keys[offset:]]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    unique_keys = keys[run_starts]
    features = (unique_keys & ((1 << settings.hash_bits) - 1)).astype(np.int32)
    return SparseRows(
        np.searchsorted(unique_keys, row_keys),
        features,
        np.diff(run_starts, append=len(keys)),
    )


class NgramTable(NamedTuple):
    """The training vocabulary: a feature index per n-gram hash and an ``idf`` per feature.

    Out-of-vocabulary n-grams map to feature 0, whose weight is always zero.
    """

    features: np.ndarray
    idf: np.ndarray


def tfidf(
    texts: pa.Array, ngrams: NgramTable, settings: LanguageSettings
) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequencies."""
    counts = count_ngrams(texts, settings)
    features = ngrams.features[counts.features]
    weights = (1 + np.log(counts.values, dtype=np.float32)) * ngrams.idf[features]
    norms = np.sqrt(counts.row_sums(weights * weights))
    return SparseRows(
        counts.bounds, features, weights / np.repeat(norms, np.diff(counts.bounds))
    )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal state: sums of adjusted (z) and squared (n) gradients per feature and class."""

    z: np.ndarray
    n: np.ndarray
    settings: LanguageSettings

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the elastic-net weights for the current state, zero wherever ``|z| <= l1``."""
        z, settings = self.z[features], self.settings
        thresholded = np.clip(z, -settings.l1, settings.l1) - z
        return thresholded / (
            (settings.beta + np.sqrt(self.n[features])) / settings.alpha + settings.l2
        )

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Apply one update for a single example, modifying only that example's features."""
        weights = self.weights(features)
        old_n = self.n[features]
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_n = self.n[features] = old_n + gradient * gradient
        sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.settings.alpha
        self.z[features] += gradient - sigma * weights


@dataclass(frozen=True)
class LanguageModel:
    """A calibrated language classifier with one weight per language and n-gram feature."""

    languages: list[str]
    ngrams: NgramTable
    weights: np.ndarray
    temperature: float
    settings: LanguageSettings

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return calibrated probabilities with one row per text and one column per language."""
        vectors = tfidf(texts, self.ngrams, self.settings)
        return softmax(_compute_logits(vectors, self.weights) / self.temperature)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score`` using only ``text``, without a shuffle.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Ties go to the first language in code point order. Long texts are
        not truncated, and duplicate rows are each scored. Existing output columns are overwritten
        and other columns are preserved. Empty input produces empty output.
        """
        broadcast_model = broadcast(docs.sparkSession, self)

        @F.arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            batches = split_batches(
                [pa.record_batch({"text": texts})], _TEXT_BYTES_PER_BATCH
            )
            return pa.concat_arrays(
                [broadcast_model.value._identify(batch["text"]) for batch in batches]
            )

        pred_col = unique_column_name(docs, "answer")
        fields = {name: F.col(pred_col)[name] for name in ("lang_pred", "score")}
        return (
            docs.withColumn(pred_col, identify(text_or_empty()))
            .withColumns(fields)
            .drop(pred_col)
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            probabilities = self.probabilities(texts.filter(has_letter))
            labels[has_letter] = np.array(self.languages, dtype=object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels), scores], ["lang_pred", "score"]
        )


def train_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on rows with non-null ``text`` and ``lang``, or return an empty model if none exist.

    In each epoch, learners start from the same state and train in parallel on partitions of
    bounded size, and their updates are averaged. Only model-sized tables are collected to the
    driver. The sample is deduplicated, and one text in ten is held out for temperature scaling.
    Invalid UTF-8 bytes are replaced.
    """
    non_null = labelled.filter(F.isnotnull("lang") & F.isnotnull("text"))
    docs = non_null.select(
        *(text_or_empty(name).alias(name) for name in ("lang", "text"))
    )
    language_counts = docs.groupBy("lang").agg(
        F.approx_count_distinct("text"), F.count("*")
    )
    counts = sorted(
        collect_at_most(language_counts, settings.max_languages, "languages")
    )
    distinct_counts = {lang: n_distinct for lang, n_distinct, _ in counts}
    languages = list(distinct_counts)
    ngrams = _fit_ngrams(docs, sum(n for *_, n in counts), settings)
    state = Ftrl(
        *np.zeros((2, len(ngrams.idf), len(languages)), dtype=np.float32), settings
    )
    if not languages:
        return LanguageModel([], ngrams, state.weights().T, 1.0, settings)

    sample = _build_training_sample(docs, distinct_counts, ngrams, settings).persist()
    try:
        examples = sample.filter(~F.col("kept_back"))
        n_learners = max(examples.select("learner").distinct().count(), 1)
        for epoch in range(settings.epochs):
            state = _run_epoch(examples, state, epoch, n_learners)
        weights = np.ascontiguousarray(state.weights().T)
        temperature = fit_temperature(
            *_compute_holdout_logits(sample.filter("kept_back"), weights)
        )
    finally:
        sample.unpersist()
    return LanguageModel(languages, ngrams, weights, temperature, settings)


def _compute_logits(vectors: SparseRows, weights: np.ndarray) -> np.ndarray:
    logits = [
        vectors.row_sums(lang_weights[vectors.features] * vectors.values)
        for lang_weights in weights
    ]
    return np.stack(logits, axis=1).astype(np.float64)


def _fit_ngrams(docs: DataFrame, n_docs: int, settings: LanguageSettings) -> NgramTable:
    n_features = 1 << settings.hash_bits

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_features, dtype=np.int64)
        for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
            np.add.at(counts, count_ngrams(batch["text"], settings).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, n long"
    )
    vocab = (
        partial_counts.groupBy("feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("feature")
    )
    features = np.zeros(n_features, dtype=np.int32)
    features[vocab["feature"].to_numpy()] = np.arange(1, vocab.num_rows + 1)
    doc_freqs = np.concatenate([[0], vocab["n"].to_numpy()])
    return NgramTable(
        features, (np.log((1 + n_docs) / (1 + doc_freqs)) + 1).astype(np.float32)
    )


def _build_training_sample(
    docs: DataFrame,
    distinct_counts: dict[str, int],
    ngrams: NgramTable,
    settings: LanguageSettings,
) -> DataFrame:
    """Featurise a stratified sample, partitioned by ``learner`` to avoid reshuffling each epoch."""
    rates = [
        (lang, i, settings.rows_per_language / distinct_counts[lang])
        for i, lang in enumerate(distinct_counts)
    ]
    rates_df = create_literal_df(
        docs.sparkSession, rates, "lang string, label int, share double"
    )
    sampled = docs.join(F.broadcast(rates_df), "lang").withColumn(
        "draw", F.xxhash64("text")
    )
    sampled = sampled.filter(
        F.shiftrightunsigned("draw", 11) / 2.0**53 < F.col("share")
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked = sampled.select("label", "draw").distinct().withColumn("place", rank)
    sample_keys = F.broadcast(
        ranked.filter(F.col("place") <= settings.rows_per_language)
    )
    is_holdout = (F.col("place") % CALIBRATE_EVERY == 0).alias("kept_back")
    examples = sampled.join(sample_keys, ["label", "draw"]).select(
        "label", "draw", is_holdout, "text"
    )

    broadcast_ngrams = broadcast(docs.sparkSession, ngrams)

    @F.arrow_udf("features array<int>, values array<float>")
    def featurise(texts: pa.Array) -> pa.Array:
        chunks = []
        for batch in split_batches(
            [pa.record_batch({"text": texts})], _TEXT_BYTES_PER_BATCH
        ):
            offsets, *entries = tfidf(batch["text"], broadcast_ngrams.value, settings)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values) for values in entries
            ]
            chunks.append(
                pa.StructArray.from_arrays(list_arrays, ["features", "values"])
            )
        return pa.concat_arrays(chunks)

    estimated_rows = sum(
        min(n, settings.rows_per_language) for n in distinct_counts.values()
    )
    n_learners = math.ceil(estimated_rows / settings.rows_per_learner)
    assigned = examples.distinct().withColumn(
        "learner", F.pmod("draw", F.lit(n_learners)).cast("int")
    )
    partitioned = assigned.repartitionById(n_learners, "learner").withColumn(
        "vector", featurise("text")
    )
    return partitioned.select("learner", "label", "draw", "kept_back", "vector.*")


def _to_sparse_rows(examples: pa.RecordBatch) -> SparseRows:
    lengths = pc.list_value_length(examples["features"]).to_numpy()
    entries = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("features", "values")
    )
    return SparseRows(np.concatenate([[0], np.cumsum(lengths)]), *entries)


def _run_epoch(examples: DataFrame, state: Ftrl, epoch: int, n_learners: int) -> Ftrl:
    broadcast_state = broadcast(examples.sparkSession, state)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        initial = broadcast_state.value
        partition = pa.concat_batches(batches).sort_by("turn")
        learner = Ftrl(initial.z.copy(), initial.n.copy(), initial.settings)
        vectors = _to_sparse_rows(partition)
        for (start, end), label in zip(
            pairwise(vectors.bounds), partition["label"].to_pylist()
        ):
            learner.learn(vectors.features[start:end], vectors.values[start:end], label)
        delta_z = (learner.z - initial.z).ravel()
        delta_n = (learner.n - initial.n).ravel()
        indices = np.flatnonzero((delta_z != 0) | (delta_n != 0))
        yield pa.record_batch(
            {"cell": indices, "z": delta_z[indices], "n": delta_n[indices]}
        )

    with_sort_key = examples.withColumn(
        "turn", F.xxhash64(F.lit(epoch), "draw", "label")
    )
    deltas = with_sort_key.mapInArrow(train_partition, "cell long, z float, n float")
    totals = (
        deltas.groupBy("cell")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.unpersist()
    z = state.z.copy()
    n = state.n.copy()
    indices = totals["cell"].to_numpy()
    z.flat[indices] += totals["z"].to_numpy() / n_learners
    n.flat[indices] += totals["n"].to_numpy() / n_learners
    return Ftrl(z, n, state.settings)


def _compute_holdout_logits(
    examples: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    score = partial(_score_batches, weights=weights)
    scored = examples.mapInArrow(score, "label int, logits array<double>").toArrow()
    logits = pc.list_flatten(scored["logits"]).to_numpy().reshape(-1, len(weights))
    return logits, scored["label"].to_numpy()


def _score_batches(
    batches: Iterable[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logits = pa.array(list(_compute_logits(_to_sparse_rows(batch), weights)))
        yield pa.record_batch({"label": batch["label"], "logits": logits})
