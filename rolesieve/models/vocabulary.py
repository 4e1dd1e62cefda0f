"""Unigram and bigram counting, vocabulary selection and IDF weighting."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rolesieve.functions.arrow_text import (
    find_terms,
    find_words,
    extract_bigrams,
    sanitize_text,
)
from rolesieve.functions.expressions import ColumnOrName
from rolesieve.functions.numbers import sum_if
from rolesieve.functions.sketches import distinct_estimate, distinct_sketch, task_group
from rolesieve.operators.frames import create_literal_df, union_by_name
from rolesieve.operators.ordering import top_k_rows
from rolesieve.operators.terms import count_term_frequencies

# Cap the vocabulary size because it is sent to every executor.
MAX_VOCABULARY = 2_000_000


@dataclass(frozen=True)
class VocabularyRules:
    """Rules for keeping the ``max_terms`` most frequent terms within document frequency bounds."""

    max_terms: int = 30_000
    min_docs: int = 2
    max_doc_share: float = 0.9

    def __post_init__(self) -> None:
        if not 1 <= self.max_terms <= MAX_VOCABULARY:
            raise ValueError(f"max_terms must be between 1 and {MAX_VOCABULARY:,}")


@dataclass(frozen=True)
class Vocabulary:
    """Terms and their inverse document frequencies, ordered by feature index."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "Vocabulary":
        """Build a vocabulary from ``term``, ``term_index`` and ``idf`` rows in any order."""
        sorted_table = table.sort_by("term_index")
        return cls(
            tuple(sorted_table["term"].to_pylist()),
            tuple(sorted_table["idf"].to_pylist()),
        )

    def to_table(self, spark: SparkSession, **extra_columns: pa.Array) -> DataFrame:
        """Return a DataFrame of ``term``, ``term_index``, ``idf`` and any extra per-term columns."""
        columns = {
            "term": pa.array(self.terms, pa.string()),
            "term_index": pa.array(range(len(self.terms)), pa.int32()),
            "idf": pa.array(self.idf, pa.float64()),
        }
        return spark.createDataFrame(pa.table(columns | extra_columns))


def count_ngrams(
    docs: DataFrame, text: ColumnOrName, stop_words: Sequence[str], *group_cols: str
) -> DataFrame:
    """Count all unigrams and bigrams with ``count_term_frequencies``."""
    return count_term_frequencies(
        docs, text, partial(find_terms, stop_words=stop_words), *group_cols
    )


def vocabulary_table(
    counts: DataFrame, n_documents: int, rules: VocabularyRules
) -> DataFrame:
    """Select terms from ``count_ngrams``, index them in code point order and add smoothed IDF."""
    n_docs = F.col("n_docs")
    eligible = counts.filter(
        n_docs.between(rules.min_docs, rules.max_doc_share * n_documents)
    )
    top_terms = top_k_rows(
        eligible, "term", [F.desc("n_occurrences"), "term"], rules.max_terms
    )
    return top_terms.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
        "n_docs",
        "n_occurrences",
        (F.log((1 + n_documents) / (1 + n_docs)) + 1).alias("idf"),
    )


def estimate_vocabulary_size(
    docs: DataFrame, text: ColumnOrName, stop_words: Sequence[str]
) -> DataFrame:
    """Return document, occurrence and approximate distinct counts for unigrams and bigrams.

    Terms are never shuffled; each task emits two fixed-size sketches.
    """

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(batch["_text"], stop_words)
            for n_words, ngrams in enumerate((words, extract_bigrams(words)), start=1):
                yield pa.record_batch(
                    {
                        "n_words": pa.array([n_words], pa.int32()),
                        "n_postings": [np.count_nonzero(np.bincount(ngrams.rows))],
                        "n_occurrences": [len(ngrams.rows)],
                        "terms": pa.ListArray.from_arrays(
                            [0, len(ngrams.terms)], ngrams.terms
                        ),
                    }
                )

    schema = "n_words int, n_postings bigint, n_occurrences bigint, terms array<string>"
    count_cols = ("n_postings", "n_occurrences")
    is_first_in_batch = F.col("pos") == 0
    sums = [sum_if(is_first_in_batch, name).alias(name) for name in count_cols]
    sketches = (
        docs.select(sanitize_text(text).alias("_text"))
        .mapInArrow(summarize_batches, schema)
        .select("n_words", *count_cols, F.posexplode("terms").alias("pos", "term"))
        .groupBy("n_words", task_group())
        .agg(*sums, distinct_sketch("term").alias("sketch"))
    )
    ngram_lengths = create_literal_df(docs.sparkSession, [(1,), (2,)], "n_words int")
    totals = [F.sum(name).alias(name) for name in count_cols]
    by_length = union_by_name([sketches, ngram_lengths]).groupBy("n_words")
    return by_length.agg(
        *totals, distinct_estimate("sketch").alias("n_distinct")
    ).fillna(0)
