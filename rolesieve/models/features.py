"""Convert model text into sparse feature vectors for the classifiers.

A row's features depend only on its own text, so they need no shuffle and also work on streams.
They are insensitive to case and to the type and amount of whitespace.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rolesieve.functions.arrow_text import (
    Found,
    find_keywords,
    find_terms,
    to_lowercase,
    normalize_whitespace_and_pad,
    slice_by_bytes,
    sanitize_text,
)
from rolesieve.functions.expressions import ColumnOrName
from rolesieve.models.sparse import SparseRows
from rolesieve.models.vocabulary import Vocabulary
from rolesieve.sources.lexicons import Lexicons

# Maps each keyword-count feature, in feature order, to its lexicon. A total is appended after them.
# It excludes the domain count, because domain terms are not a computational signal.
COUNT_LEXICONS = {
    "ai_ml_term_count": "ai_ml",
    "data_science_term_count": "data_science",
    "comp_bio_term_count": "comp_bio",
    "biotech_domain_term_count": "biotech_domain",
    "tools_framework_count": "tools",
}
DOMAIN_COUNT = "biotech_domain_term_count"
TOTAL_COUNT = "total_computational_signals"
COUNT_NAMES = (*COUNT_LEXICONS, TOTAL_COUNT)

KeywordLists = Mapping[str, Sequence[str]]


def counted_terms(lexicons: Lexicons) -> dict[str, tuple[str, ...]]:
    """Return the lexicon terms for each keyword-count feature."""
    return {name: lexicons.terms(lexicon) for name, lexicon in COUNT_LEXICONS.items()}


def keyword_counts(text: ColumnOrName, counted: KeywordLists) -> Column:
    """Return a struct column with the number of matching terms per keyword list, plus the total."""
    names = [*counted, TOTAL_COUNT]

    @F.arrow_udf(", ".join(f"{name} int" for name in names))
    def count_keywords(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(_keyword_counts(texts, counted)), names)

    return count_keywords(sanitize_text(text))


def vector_entries(vector: ColumnOrName) -> Column:
    """Return a sparse vector's non-zero entries as an array of ``feature_index`` and ``value``."""
    fields = F.unwrap_udt(vector)
    return F.arrays_zip(
        fields["indices"].alias("feature_index"), fields["values"].alias("value")
    )


def compute_vocabulary_coverage(vectors_df: DataFrame) -> DataFrame:
    """Compute known/unseen term counts and weight checksums from ``features`` and ``n_terms``."""
    fields = F.unwrap_udt("features")
    zero = F.lit(0.0)
    weights = fields["values"]
    weighted_indices = F.zip_with(
        fields["indices"], weights, lambda index, weight: index * weight
    )
    return vectors_df.select(
        "job_id",
        F.size(weights).alias("n_known"),
        (F.col("n_terms") - F.size(weights)).alias("n_unseen"),
        F.aggregate(weights, zero, lambda acc, x: acc + x).alias("weight_sum"),
        F.coalesce(F.array_max(weights), zero).alias("max_weight"),
        F.aggregate(weighted_indices, zero, lambda acc, x: acc + x).alias(
            "index_weight_sum"
        ),
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Normalized TF-IDF weights, followed by unscaled keyword counts if ``counted`` has lists."""

    vocabulary: Vocabulary
    stop_words: tuple[str, ...]
    counted: KeywordLists

    @property
    def count_names(self) -> tuple[str, ...]:
        return (*self.counted, TOTAL_COUNT) if self.counted else ()

    @property
    def width(self) -> int:
        return len(self.vocabulary.terms) + len(self.count_names)

    def extends(self, other: "FeatureSpace") -> bool:
        """Return whether ``other`` has the same TF-IDF features and no keyword counts."""
        same_tfidf = (self.vocabulary, self.stop_words) == (
            other.vocabulary,
            other.stop_words,
        )
        return same_tfidf and not other.counted

    def vector(self, text: ColumnOrName) -> Column:
        """Return the text's sparse feature vector."""
        counted = self.counted

        def encode(
            texts: pa.Array, found: Found, terms: pa.Array, idf: np.ndarray
        ) -> pa.Array:
            return _build_feature_vectors(texts, found.among(terms), idf, counted)

        return self._per_text(text, VectorUDT(), encode)

    def vector_with_term_count(self, text: ColumnOrName) -> Column:
        """Return a struct of ``features`` and ``n_terms`` (distinct terms, known or unseen)."""
        counted = self.counted
        schema = StructType().add("features", VectorUDT()).add("n_terms", "integer")

        def encode(
            texts: pa.Array, found: Found, terms: pa.Array, idf: np.ndarray
        ) -> pa.Array:
            vectors = _build_feature_vectors(texts, found.among(terms), idf, counted)
            n_terms = np.diff(found.tally()[0].offsets(len(texts))).astype(np.int32)
            return pa.StructArray.from_arrays(
                [vectors, n_terms], ["features", "n_terms"]
            )

        return self._per_text(text, schema, encode)

    def term_weights(self, text: ColumnOrName) -> Column:
        """Return an array of the text's in-vocabulary terms with their ``tf`` and ``weight``."""

        def encode(
            texts: pa.Array, found: Found, terms: pa.Array, idf: np.ndarray
        ) -> pa.Array:
            matches, tf = found.among(terms).tally()
            fields = [
                terms.take(matches.ids),
                tf.astype(np.int32),
                _compute_tfidf(matches, tf, idf),
            ]
            entries = pa.StructArray.from_arrays(fields, ["term", "tf", "weight"])
            return pa.ListArray.from_arrays(matches.offsets(len(texts)), entries)

        return self._per_text(
            text, "array<struct<term:string,tf:int,weight:double>>", encode
        )

    def _per_text(
        self, text: ColumnOrName, data_type: DataType | str, encode: Callable
    ) -> Column:
        """Apply ``encode`` in an Arrow UDF to each text batch, its terms, the vocabulary and IDF."""
        terms = pa.array(self.vocabulary.terms, pa.string())
        idf = np.array(self.vocabulary.idf)
        vocab_bc = SparkSession.active().sparkContext.broadcast((terms, idf))
        stop_words = self.stop_words

        @F.arrow_udf(data_type)
        def vectorize(texts: pa.Array) -> pa.Array:
            batches = (texts[batch_slice] for batch_slice in slice_by_bytes(texts))
            return pa.concat_arrays(
                [
                    encode(batch, find_terms(batch, stop_words), *vocab_bc.value)
                    for batch in batches
                ]
            )

        return vectorize(sanitize_text(text))


def _compute_tfidf(matches: Found, tf: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute L2-normalized TF-IDF weights. MLlib has neither sublinear TF nor this IDF formula."""
    weights = (1 + np.log(tf)) * idf[matches.ids]
    return weights / np.sqrt(np.bincount(matches.rows, weights**2))[matches.rows]


def _keyword_counts(texts: pa.Array, counted: KeywordLists) -> np.ndarray:
    """Return a count matrix with a row per keyword list, a total row, and a column per text."""
    terms = sorted({term for keywords in counted.values() for term in keywords})
    found = find_keywords(to_lowercase(normalize_whitespace_and_pad(texts)), terms)
    counts = {
        name: np.diff(found.among(pa.array(keywords, pa.string())).offsets(len(texts)))
        for name, keywords in counted.items()
    }
    total = sum(counts.values()) - counts.get(DOMAIN_COUNT, 0)
    return np.array([*counts.values(), total], np.int32)


def _build_feature_vectors(
    texts: pa.Array, found: Found, idf: np.ndarray, counted: KeywordLists
) -> pa.Array:
    matches, tf = found.tally()
    rows = SparseRows(
        matches.offsets(len(texts)),
        matches.ids,
        _compute_tfidf(matches, tf, idf),
        len(idf),
    )
    return (
        rows.followed_by(_keyword_counts(texts, counted).T) if counted else rows
    ).to_vectors()
