"""Queries on the training rows and their derived features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolesieve.functions.text import model_text
from rolesieve.jobs.training import write_vectors
from rolesieve.models import features, folds, vocabulary
from rolesieve.models.training import LEVEL, RELEVANCE, TARGETS, TrainingSet
from rolesieve.plans.master import with_posting_context
from rolesieve.plans.training_rows import (
    posting_model_text,
    text_columns,
    get_training_rows,
)
from rolesieve.queries.labels import load_cleaned_labels
from rolesieve.sources.outputs import Output
from rolesieve.sources.scratch import materialize
from rolesieve.sources.tables import Tables


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Build a training set from the eligible cleaned labels in ``data_dir``."""
    tables = Tables(spark, data_dir)
    return TrainingSet(get_training_rows(load_cleaned_labels(tables)), tables.lexicons)


def select_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with their label and model text."""
    rows = get_training_rows(load_cleaned_labels(Tables(spark, data_dir)))
    return rows.select("job_id", "label", "model_text")


def context_model_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed posting's model text, enriched with skills and company context."""
    tables = Tables(spark, data_dir)
    rows = with_posting_context(tables["reviewed_labels"], tables.raw)
    return rows.select("job_id", model_text(*text_columns(rows)).alias("context_text"))


def count_ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and total count of each unigram and bigram in the archive."""
    tables = Tables(spark, data_dir)
    stop_words = tables.lexicons.terms("stop_words")
    counts = vocabulary.count_ngrams(
        tables["postings"], posting_model_text(), stop_words
    )
    n_words = F.when(F.col("term").contains(" "), 2).otherwise(1).alias("n_words")
    return counts.select("term", n_words, "n_docs", "n_occurrences")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct unigrams and bigrams in the archive."""
    tables = Tables(spark, data_dir)
    stop_words = tables.lexicons.terms("stop_words")
    return vocabulary.estimate_vocabulary_size(
        tables["postings"], posting_model_text(), stop_words
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifiers' vocabulary with counts and inverse document frequencies."""
    return load_training_set(spark, data_dir).vocabulary_table()


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weights of the vocabulary terms present in each training document."""
    training_set = load_training_set(spark, data_dir)
    weights = training_set.space(RELEVANCE).term_weights("model_text")
    return training_set.docs.select("job_id", F.inline(weights))


def vectorize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write posting vectors using the training vocabulary and return vocabulary coverage."""
    feature_space = load_training_set(spark, data_dir).space(RELEVANCE)
    version = write_vectors(
        Tables(spark, data_dir)["postings"], feature_space, Output.temporary(spark)
    )
    return features.compute_vocabulary_coverage(version.parquet("vectors"))


def lexicon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The level model's six keyword counts for every posting."""
    tables = Tables(spark, data_dir)
    counts = features.keyword_counts(
        posting_model_text(), features.counted_terms(tables.lexicons)
    )
    return tables["postings"].withColumn("counts", counts).select("job_id", "counts.*")


def assemble_level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the level model's feature matrix."""
    training_set = load_training_set(spark, data_dir)
    vector = training_set.space(LEVEL).vector("model_text")
    vectors = training_set.docs.withColumn("vector", vector)
    return vectors.select("job_id", F.inline(features.vector_entries("vector")))


def class_weights_and_fold_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balanced class weights and the number of folds each target supports."""
    rows = get_training_rows(load_cleaned_labels(Tables(spark, data_dir)))
    return folds.build_training_plan(
        rows, {target.name: target.column for target in TARGETS}
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to a stratified cross-validation fold."""
    rows = materialize(select_training_rows(spark, data_dir).select("job_id", "label"))
    n_folds = folds.resolve_n_folds(
        folds.count_rows_per_class(rows, ["label"])["label"]
    )
    return folds.with_stratified_folds(rows, "label", n_folds)
