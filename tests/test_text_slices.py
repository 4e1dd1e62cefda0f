"""Test that large text batches are tokenised one slice at a time. All test data is synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F

from rolesieve.functions import arrow_text
from rolesieve.models import features
from rolesieve.models.vocabulary import Vocabulary
from rolesieve.operators.terms import count_term_frequencies
from tests.support import rows

N_TEXTS = 600


def make_large_batch_df(spark):
    """Build a 5 MB partition of texts alternating between two words; every third ends in "assay"."""
    word = F.when(F.col("id") % 2 == 0, "forklift ").otherwise("genomics ")
    text = F.concat(
        F.repeat(word, 1_000), F.when(F.col("id") % 3 == 0, "assay").otherwise("")
    )
    return spark.range(N_TEXTS, numPartitions=1).withColumn("text", text)


def make_memory_limited_finder():
    def find_terms_with_limit(texts, stop_words=()):
        if texts.nbytes > 2_000_000:
            raise MemoryError(f"{texts.nbytes} bytes of text at once")
        return find_terms(texts, stop_words)

    find_terms = arrow_text.find_terms
    return find_terms_with_limit


def test_slice_by_bytes_preserves_text_boundaries(monkeypatch):
    monkeypatch.setattr(arrow_text, "BYTES_PER_SLICE", 4)
    texts = pa.array(["ab", "", "é", "c", "a much longer text!", "d", ""])
    chunks = [
        texts[text_slice].to_pylist() for text_slice in arrow_text.slice_by_bytes(texts)
    ]
    assert chunks == [["ab", "", "é"], ["c", "a much longer text!"], ["d", ""]]
    assert arrow_text.slice_by_bytes(texts[:0]) == [slice(0, 0)]


def test_large_batch_is_vectorized_in_slices(spark, monkeypatch):
    monkeypatch.setattr(features, "find_terms", make_memory_limited_finder())
    vocabulary = Vocabulary(("assay", "forklift", "genomics"), (1.0, 1.0, 1.0))
    feature_space = features.FeatureSpace(vocabulary, (), {"bio_count": ("genom",)})
    indices = features.vector_entries(feature_space.vector("text"))["feature_index"]
    expected = [
        (i, [0] * (i % 3 == 0) + ([2, 3, 4] if i % 2 else [1])) for i in range(N_TEXTS)
    ]
    assert rows(make_large_batch_df(spark).select("id", indices)) == expected


def test_large_batch_terms_are_counted_in_slices(spark):
    texts_df = make_large_batch_df(spark).withColumn("side", F.col("id") % 2)
    counts_df = count_term_frequencies(
        texts_df, "text", make_memory_limited_finder(), "side"
    ).filter(~F.col("term").contains(" "))
    assert rows(counts_df) == [
        (0, "assay", 100, 100),
        (0, "forklift", 300, 300_000),
        (1, "assay", 100, 100),
        (1, "genomics", 300, 300_000),
    ]
