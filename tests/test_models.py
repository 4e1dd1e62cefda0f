"""Tests for cross-validation folds, the solver, model bundles and the cascade on synthetic text."""

import json
import random
from collections import Counter
from dataclasses import replace
from itertools import count
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F
from rolesieve.models import softmax, sparse
from rolesieve.models.cascade import Cascade
from rolesieve.models.classifier import (
    DESCRIPTION_FILE,
    ModelBundleError,
    TextClassifier,
)
from rolesieve.models.folds import resolve_n_folds, with_stratified_folds
from rolesieve.models.sparse import BandedRows, SparseRows
from rolesieve.models.training import (
    RELEVANCE,
    TooFewClassesError,
    TrainingSet,
    TrainingSettings,
)
from rolesieve.models.vocabulary import VocabularyRules
from rolesieve.operators.frames import MissingColumnError
from rolesieve.plans.training_rows import get_training_rows
from rolesieve.rubric import ADJACENT, CONTEXT_ONLY, CORE, EXCLUDE
from rolesieve.sources.lexicons import Lexicons
from tests import awkward
from tests.exact_models import ReferenceModel
from tests.support import get_query_plan, rows, stop, table, write_files

LEXICONS = Lexicons(awkward.TERMS)
TOPICS = {
    CORE: "python genomics statistics model",
    ADJACENT: "bench assay gmp culture",
    CONTEXT_ONLY: "sales budget payroll brand",
    EXCLUDE: "forklift kitchen shift cleaning",
}


def make_training_df(spark, records):
    schema = "job_id bigint, clean_label string, title string, description string"
    return get_training_rows(
        table(spark, schema, [(i, *record) for i, record in enumerate(records)])
    )


@pytest.fixture(scope="module")
def sample(spark):
    rng = random.Random(8)
    all_words = " ".join(TOPICS.values()).split()
    labels = rng.choices(list(TOPICS), weights=[1, 4, 3, 2], k=150)
    texts = [
        rng.choices(TOPICS[label].split() * 4 + all_words, k=9) for label in labels
    ]
    records = [
        (label, title, " ".join(rest))
        for label, (title, *rest) in zip(labels, texts, strict=True)
    ]
    return make_training_df(
        spark, [*records, (CORE, None, None), (EXCLUDE, "the", "unique 🚀")]
    )


@pytest.fixture(scope="module")
def training(sample):
    return TrainingSet(sample, LEXICONS)


@pytest.fixture(scope="module")
def cascade(training):
    return training.fit_cascade()


def make_texts_df(spark, texts):
    return table(spark, "id int, model_text string", list(enumerate(texts)))


def test_stratified_folds_are_balanced_overall_and_per_class(spark):
    class_sizes = {CORE: 210, ADJACENT: 2047, CONTEXT_ONLY: 1696, EXCLUDE: 904}
    records = list(enumerate(Counter(class_sizes).elements()))
    folds = rows(
        with_stratified_folds(
            table(spark, "job_id bigint, label string", records), "label", 5
        )
    )
    assert Counter(fold for *_, fold in folds) == {
        1: 972,
        2: 972,
        3: 971,
        4: 971,
        5: 971,
    }
    for (label, _), n in Counter(row[1:] for row in folds).items():
        assert n - class_sizes[label] // 5 in (0, 1)
    reordered_df = table(
        spark, "job_id bigint, label string", records[::-1]
    ).repartition(3)
    assert rows(with_stratified_folds(reordered_df, "label", 5)) == folds
    assert rows(with_stratified_folds(reordered_df, "label", 5, seed=1)) != folds


@pytest.mark.parametrize(("smallest", "n_folds"), [(9, 5), (3, 3), (1, 1)])
def test_fold_count_is_capped_by_smallest_class(smallest, n_folds):
    assert resolve_n_folds({"a": 100, "b": smallest}) == n_folds


def test_vocabulary_cap_keeps_most_frequent_terms_and_breaks_ties_by_term(spark):
    texts = ["zz zz all", "zz all", "bb aa all", "aa all bb", "once all"]
    settings = TrainingSettings(vocabulary=VocabularyRules(max_terms=2))
    training = TrainingSet(
        make_training_df(spark, [(CORE, text) for text in texts]), LEXICONS, settings
    )
    assert training.vocabulary.terms == ("aa", "zz")


def test_sparse_matrix_products_match_dense(monkeypatch):
    monkeypatch.setattr(sparse, "ENTRIES_PER_BAND", 16)
    rng = np.random.default_rng(4)
    dense = rng.normal(size=(40, 30)) * (rng.random((40, 30)) < rng.random((40, 1)))
    dense[[0, 7, 39]] = dense[:, [0, 29]] = 0
    empty_matrix = SparseRows(np.zeros(41, int), np.zeros(0, int), np.zeros(0), width=0)
    matrix = empty_matrix.followed_by(dense[:, :20]).followed_by(dense[:, 20:])
    matrix = SparseRows.from_vectors(matrix.to_vectors()[1:], 30)
    weights = rng.normal(size=(2, 3, 30))
    factors = rng.normal(size=(4, 39))
    assert np.allclose(BandedRows(matrix).times(weights), weights @ dense[1:].T)
    assert np.allclose(
        BandedRows(matrix.transposed()).times(factors), factors @ dense[1:]
    )


def test_both_models_converge_to_reference_optimum(sample, cascade):
    texts, *targets = zip(*rows(sample, "model_text", "label", "level"), strict=True)
    for model, labels in zip((cascade.gate, cascade.level), targets, strict=True):
        reference = ReferenceModel(
            texts, labels, LEXICONS, counts=model is cascade.level
        )
        assert list(model.space.vocabulary.terms) == reference.terms
        assert (
            reference.objective(model.weights)
            < reference.objective(reference.weights) * 1.0001
        )
        assert np.abs(model.weights - reference.weights)[:, :-1].max() < 0.02


def test_solver_matches_mllib(training, cascade):
    examples_df = training.examples(RELEVANCE)
    sizes_df = examples_df.groupBy("truth").count()
    weighted_df = examples_df.join(sizes_df, "truth").withColumn(
        "w", training.n_rows / 4 / F.col("count")
    )
    mllib_model = LogisticRegression(
        labelCol="class_index",
        weightCol="w",
        regParam=1 / training.n_rows,
        standardization=False,
    ).fit(weighted_df.coalesce(1))
    assert (
        np.abs(
            mllib_model.coefficientMatrix.toArray() - cascade.gate.weights[:, :-1]
        ).max()
        < 0.02
    )


def test_fit_is_independent_of_partitioning(sample, cascade, monkeypatch):
    monkeypatch.setattr(softmax, "MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr(softmax, "ROWS_PER_BLOCK", 7)
    monkeypatch.setattr(softmax, "TREE_FAN_IN", 2)
    refitted = TrainingSet(sample.repartition(8), LEXICONS).fit(RELEVANCE)
    assert np.allclose(refitted.weights, cascade.gate.weights, atol=1e-6)


def test_fit_recovers_from_cache_eviction(training, cascade, monkeypatch):
    call_counter = count(1)
    original_sum_over = softmax._sum_over

    def evict_blocks_once(blocks, measure):
        if next(call_counter) == 4:
            blocks.unpersist(blocking=True).cache()
        return original_sum_over(blocks, measure)

    monkeypatch.setattr(softmax, "_sum_over", evict_blocks_once)
    assert np.array_equal(training.fit(RELEVANCE).weights, cascade.gate.weights)
    assert next(call_counter) > 5


def test_fit_rejects_single_class(spark):
    with pytest.raises(TooFewClassesError, match="found: Core"):
        TrainingSet(
            make_training_df(spark, [(CORE, "aa"), (CORE, "bb")]), LEXICONS
        ).fit(RELEVANCE)


def test_load_rejects_missing_and_incomplete_bundles(spark, cascade, tmp_path):
    cascade.gate.save(spark, f"{tmp_path}/gate")
    with pytest.raises(ModelBundleError, match="has no model.json"):
        Cascade.load(spark, f"{tmp_path}/gate", f"{tmp_path}/absent")
    metadata = {DESCRIPTION_FILE: (tmp_path / "gate" / DESCRIPTION_FILE).read_text()}
    with pytest.raises(ModelBundleError, match="has no terms"):
        TextClassifier.load(spark, write_files(tmp_path / "a", metadata))
    with pytest.raises(ModelBundleError, match="it has 0 of"):
        TextClassifier.load(
            spark, write_files(tmp_path / "b", metadata | {"terms/_none": ""})
        )


def test_load_rejects_level_model_with_mismatched_count_features(
    spark, cascade, tmp_path
):
    space = cascade.level.space
    reordered = replace(space, counted=dict(reversed(space.counted.items())))
    cascade.gate.save(spark, f"{tmp_path}/gate")
    replace(cascade.level, space=reordered).save(spark, f"{tmp_path}/level")
    for level_dir in ("level", "gate"):
        with pytest.raises(ModelBundleError, match="keyword counts"):
            Cascade.load(spark, f"{tmp_path}/gate", f"{tmp_path}/{level_dir}")


def test_gate_marks_only_excluded_postings_irrelevant(spark, cascade):
    predictions_df = cascade.answer(make_texts_df(spark, TOPICS.values()))
    assert rows(
        predictions_df, "id", "relevant", "relevance_prediction", "prediction"
    ) == [
        (0, True, CORE, "Moderate"),
        (1, True, ADJACENT, "Low"),
        (2, True, CONTEXT_ONLY, "None"),
        (3, False, EXCLUDE, None),
    ]
    for row in predictions_df.collect():
        assert sum(row.relevance_probabilities.values()) == pytest.approx(1)
        if row.relevant:
            assert row.message is None
            assert set(row.probabilities) == {"None", "Low", "Moderate"}
        else:
            assert EXCLUDE in row.message and row.probabilities is None


def test_cascade_tokenizes_once_and_does_not_shuffle(spark, cascade):
    plan = get_query_plan(
        cascade.answer(spark.range(9).select(F.hex("id").alias("model_text")))
    )
    assert plan.count("vectorize(") == 1 and "Exchange" not in plan


def test_cascade_supports_models_with_different_vocabularies(spark, sample, cascade):
    settings = TrainingSettings(vocabulary=VocabularyRules(max_terms=12))
    gate = TrainingSet(sample, LEXICONS, settings).fit(RELEVANCE)
    df = make_texts_df(spark, [*TOPICS.values(), "|"])
    for pair in (cascade, Cascade(gate, cascade.level)):
        model_predictions = (
            model.predict(df).collect() for model in (pair.gate, pair.level)
        )
        expected = zip(*model_predictions, strict=True)
        for row, (gate_row, level_row) in zip(
            pair.answer(df).collect(), expected, strict=True
        ):
            probability = row.relevance_probabilities[gate_row.predicted]
            assert probability == pytest.approx(gate_row.probability)
            assert row.prediction == (level_row.predicted if row.relevant else None)
