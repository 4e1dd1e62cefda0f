"""Tests for model queries on the supplied labels, using exact optima and held-out accuracy."""

from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from rolesieve.functions.text import model_text
from rolesieve.models.classifier import INTERCEPT
from rolesieve.plans.training_rows import get_excluded_rows, get_training_rows
from rolesieve.queries import features, models
from rolesieve.queries.labels import load_cleaned_labels
from rolesieve.rubric import EXCLUDE, REJECTED
from rolesieve.sources.tables import Tables
from tests.exact_models import ReferenceModel
from tests.support import rows

TOLERANCE = 0.02


@pytest.fixture(scope="module")
def tables(spark, data_dirs):
    return Tables(spark, data_dirs["small"])


@pytest.fixture(scope="module")
def run(tables):
    return lambda query: query(tables.spark, tables.folder).collect()


@pytest.fixture(scope="module")
def training(tables):
    training_df = get_training_rows(load_cleaned_labels(tables))
    return {row.job_id: row for row in training_df.collect()}


@pytest.fixture(scope="module")
def fit_exactly(tables, training):
    def fit(target, ids=training):
        texts, labels = (
            [training[job_id][name] for job_id in ids]
            for name in ("model_text", target)
        )
        return ReferenceModel(texts, labels, tables.lexicons, counts=target == "level")

    return fit


@pytest.fixture(scope="module")
def gate(fit_exactly):
    return fit_exactly("label")


@pytest.fixture(scope="module")
def level(fit_exactly):
    return fit_exactly("level")


def assert_near_optimum(reference, texts, predictions):
    """Assert that predictions match the reference's top class and probability, within tolerance."""
    assert predictions
    for class_probs, (predicted, probability) in zip(
        reference.probabilities(texts), predictions, strict=True
    ):
        assert probability == pytest.approx(class_probs[predicted], abs=TOLERANCE)
        assert probability == pytest.approx(max(class_probs.values()), abs=TOLERANCE)


def assert_predictions_match(reference, result, training):
    """Compare training row predictions (last two columns: class, probability) to the reference."""
    texts = [training[row.job_id].model_text for row in result]
    assert_near_optimum(reference, texts, [row[-2:] for row in result])


def test_coefficients_minimize_objective(run, gate):
    coefficients = {
        (name, term): value
        for name, term, value in run(models.fit_relevance_coefficients)
    }
    columns = (*gate.terms, INTERCEPT)
    weights = np.array(
        [[coefficients.pop((name, term)) for term in columns] for name in gate.classes]
    )
    assert not coefficients and weights[:, -1].sum() == pytest.approx(0, abs=1e-12)
    assert gate.objective(weights) <= gate.objective(gate.weights) * 1.0001


def test_top_terms_match_reference_model(run, gate, level):
    cases = [
        (models.relevance_top_terms, gate, 40),
        (models.level_signed_terms, level, 20),
    ]
    for query, reference, top_n in cases:
        rankings = defaultdict(list)
        for row in sorted(run(query), key=lambda row: row.place):
            rankings[row.class_name, row.asDict().get("direction")].append(row)
        assert len(rankings) * top_n == 160
        for (name, direction), ranking in rankings.items():
            weights = reference.weights[reference.classes.index(name)]
            term_weights = dict(zip(reference.terms, weights, strict=False))
            top_weights = sorted(
                term_weights.values(), reverse=direction != "negative"
            )[:top_n]
            coefficients = [row.coefficient for row in ranking]
            assert coefficients == pytest.approx(top_weights, abs=TOLERANCE)
            assert coefficients == pytest.approx(
                [term_weights[r.term] for r in ranking], abs=TOLERANCE
            )


@pytest.mark.parametrize(
    ("query", "target", "accuracy"),
    [
        (models.train_relevance_model, "label", 0.75),
        (models.train_level_model, "level", 0.65),
    ],
)
def test_every_row_has_out_of_fold_prediction(
    run, tables, training, query, target, accuracy
):
    result = run(query)
    expected = sorted((job_id, row[target]) for job_id, row in training.items())
    assert sorted(row[:2] for row in result) == expected
    assert (
        fmean(actual == predicted for _, actual, _, predicted, _ in result) >= accuracy
    )
    texts = [training[row.job_id].model_text for row in result]
    labels = [None if row.fold == 2 else row[1] for row in result]
    reference = ReferenceModel(texts, labels, tables.lexicons, counts=target == "level")
    held_out = [row for row in result if row.fold == 2]
    assert_predictions_match(reference, held_out, training)


def test_refit_has_no_leakage_from_held_out_fold(run, training, fit_exactly):
    result = run(models.cross_validate_with_refit)
    assert sorted(row[:3] for row in result) == sorted(run(features.stratified_folds))
    reference = fit_exactly("label", [row.job_id for row in result if row.fold != 5])
    held_out = [row for row in result if row.fold == 5]
    assert {row.n_terms for row in held_out} == {len(reference.terms)}
    assert_predictions_match(reference, held_out, training)
    assert fmean(row.true_label == row.predicted_label for row in result) >= 0.75


def test_out_of_time_holdout_trains_on_older_postings(
    run, tables, training, fit_exactly
):
    raw_times = rows(tables["postings"].fillna(""), "job_id", "original_listed_time")
    valid_times = [
        (job_id, time)
        for job_id, time in raw_times
        if time.removesuffix(".0").isdigit()
    ]
    times = {job_id: float(time) for job_id, time in valid_times if job_id in training}
    train_ids = [job_id for job_id, time in times.items() if time < 1_711_929_600_000]
    reference = fit_exactly("label", train_ids)
    result = run(models.out_of_time_holdout)
    assert {row.job_id for row in result} == set(times) - set(train_ids)
    assert {(row.n_train, row.n_terms) for row in result} == {
        (len(train_ids), len(reference.terms))
    }
    assert_predictions_match(reference, result, training)
    assert fmean(row.true_label == row.predicted_label for row in result) >= 0.70


def test_evaluation_tables_are_consistent(run, training):
    cells = run(models.model_confusion_matrices)
    queries = {
        "relevance": (
            models.relevance_class_report,
            models.relevance_fold_metrics,
            0.70,
        ),
        "level": (models.level_class_report, models.level_fold_metrics, 0.48),
    }
    for model, (class_report, fold_metrics, min_f1_macro) in queries.items():
        report = {row.row_name: row for row in run(class_report)}
        diagonal = [c for c in cells if c.model == model and c.row_no == c.column_no]
        assert len(diagonal) == 4
        for cell in diagonal:
            class_metrics = report[cell.true_class]
            assert (cell.n, cell.support) == (
                class_metrics.n_right,
                class_metrics.support,
            )
        *folds, mean = run(fold_metrics)
        assert [fold.n_train + fold.n_test for fold in folds] == [len(training)] * 5
        assert mean.f1_macro == pytest.approx(fmean(fold.f1_macro for fold in folds))
        assert mean.f1_macro >= min_f1_macro
    rejected = {
        cell.true_class: cell.n for cell in cells if cell.predicted_class == EXCLUDE
    }
    assert {
        row.true_label: row.n_rejected for row in run(models.gate_leak_audit)
    } == rejected


def test_rarest_label_has_widest_f1_interval(run, training):
    result = run(models.relevance_f1_intervals)
    assert sum(row.support for row in result) == len(training)
    assert all(0 < row.f1_low < row.f1_score < row.f1_high < 1 for row in result)
    widest_interval = max(result, key=lambda row: row.f1_high - row.f1_low)
    assert widest_interval.support == min(row.support for row in result)


def test_cascade_meets_held_out_accuracy_threshold(run, training):
    report = {row.row_name: row for row in run(models.cascade_class_report)}
    assert report[REJECTED].support == sum(
        row.label == EXCLUDE for row in training.values()
    )
    assert report["accuracy"].support == len(training)
    assert report["accuracy"].f1_score >= 0.65


def test_random_forest_beats_majority_class_baseline(run):
    result = {row.model: row for row in run(models.compare_level_models)}
    max_baseline_f1 = 1 / 4
    assert result["random_forest"].f1_macro > max_baseline_f1
    best = max(result.values(), key=lambda row: row.f1_macro)
    assert [row for row in result.values() if row.is_best] == [best]


def test_every_training_variant_is_validated(run, training, gate):
    result = {row.variant: row for row in run(models.compare_training_variants)}
    assert result["confident"].n_rows == result["with_context"].n_rows == len(training)
    assert result["all_rows"].n_rows > len(training)
    assert (
        result["with_context"].n_terms > result["confident"].n_terms == len(gate.terms)
    )
    assert all(row.f1_weighted >= 0.72 for row in result.values())


def test_excluded_rows_are_scored_by_reloaded_model(run, tables, gate):
    texts = dict(
        rows(get_excluded_rows(load_cleaned_labels(tables)), "job_id", "model_text")
    )
    result = sorted(run(models.predict_held_back_labels))
    assert [row.job_id for row in result] == list(texts)
    assert_near_optimum(gate, list(texts.values()), [row[2:4] for row in result])
