"""Score document quality with a small neural network over pooled word vectors.

Word vectors are learned from the full corpus without labels. The network is trained on a bounded
sample of labelled documents, part of which is held out for probability calibration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolesieve.llm.calibration import fit_temperature
from rolesieve.llm.documents import (
    doc_id,
    select_id_and_text,
    split_batches,
    text_or_empty,
)
from rolesieve.llm.network import Network, NetworkSettings, fit_network, sigmoid
from rolesieve.llm.random_indexing import (
    TEXT_BYTES_PER_BATCH,
    IndexingSettings,
    WordVectors,
    fit_word_vectors,
)
from rolesieve.operators.frames import filter_without_pushdown
from rolesieve.operators.ordering import top_k_rows
from rolesieve.session import broadcast

THRESHOLD = 0.3
CALIBRATE_EVERY = 5


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the word vectors, the network and the maximum number of labelled examples."""

    indexing: IndexingSettings = IndexingSettings()
    network: NetworkSettings = NetworkSettings()
    max_examples: int = 20_000


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, a classifier over the pooled vectors, and its calibration temperature."""

    vectors: WordVectors
    network: Network
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return sigmoid(
            self.network.log_odds(self.vectors.pooled(texts)) / self.temperature
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of high quality, using only ``text`` and no shuffle.

        Long texts are not truncated. Null and empty texts are scored as having no words. Identical
        texts get the same score, and duplicate rows are each scored. An existing ``score`` column
        is overwritten, other columns are preserved, and empty input gives empty output.
        """
        model_bc = broadcast(docs.sparkSession, self)

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [*map(model_bc.value.probabilities, _slice_texts(texts))]
                )
            )

        return docs.withColumn("score", predict_quality(text_or_empty()))

    def drop_poor(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, preserving the input columns."""
        scored = self.score(docs.select(F.struct("*").alias("row"), "text"))
        return filter_without_pushdown(scored, F.col("score") >= threshold).select(
            "row.*"
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit word vectors on all ``docs`` and a classifier on ``labels`` (``doc_id``, ``quality``).

    At most ``max_examples`` labelled documents are used, sampled by id hash. Null labels and ids
    are ignored. An id or text with multiple labels counts once, by majority vote, with ties treated
    as high quality. Other columns are ignored. Without labels, every score is 0.5.
    """
    vectors = fit_word_vectors(docs, settings.indexing)
    features, targets = _examples(docs, labels, vectors, settings.max_examples)
    is_holdout = np.arange(1, len(targets) + 1) % CALIBRATE_EVERY == 0
    network = fit_network(features[~is_holdout], targets[~is_holdout], settings.network)
    log_odds = network.log_odds(features[is_holdout])
    logits = np.column_stack([np.zeros_like(log_odds), log_odds])
    return QualityModel(vectors, network, fit_temperature(logits, targets[is_holdout]))


def _examples(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pooled vectors and labels for a sample of documents, ordered by text hash."""
    vectors_bc = broadcast(docs.sparkSession, vectors)

    @F.arrow_udf("binary")
    def embed_texts(texts: pa.Array) -> pa.Array:
        rows = (
            row
            for batch in _slice_texts(texts)
            for row in vectors_bc.value.pooled(batch)
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    majority_label = (F.avg("quality") >= 0.5).cast("int").alias("quality")
    valid_labels = labels.select(
        doc_id().alias("doc_id"), F.col("quality").cast("int")
    ).dropna()
    per_id = valid_labels.groupBy("doc_id").agg(majority_label)
    sampled_labels = F.broadcast(
        top_k_rows(per_id, "doc_id", [F.xxhash64("doc_id")], max_examples)
    )
    per_text = (
        select_id_and_text(docs)
        .join(sampled_labels, "doc_id")
        .select(
            F.xxhash64("text").alias("digest"),
            embed_texts("text").alias("features"),
            "quality",
        )
        .groupBy("digest", "features")
        .agg(majority_label)
    )
    # One id can map to any number of texts, so apply the limit to the texts as well.
    sample = top_k_rows(per_text, "digest", ["digest"], max_examples).toArrow()
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
    return features.reshape(-1, vectors.pooled_width), sample["quality"].to_numpy()


def _slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    batches = split_batches([pa.record_batch({"text": texts})], TEXT_BYTES_PER_BATCH)
    return (batch["text"] for batch in batches)
