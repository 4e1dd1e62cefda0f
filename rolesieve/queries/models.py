"""Queries that train and evaluate the two classifiers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolesieve.jobs import training as jobs
from rolesieve.models import experiments, metrics
from rolesieve.models.classifier import TextClassifier
from rolesieve.models.training import LEVEL, RELEVANCE, Target
from rolesieve.operators.frames import union_by_name
from rolesieve.plans.training_rows import get_excluded_rows, get_training_rows
from rolesieve.queries.features import load_training_set
from rolesieve.queries.labels import load_cleaned_labels
from rolesieve.sources.outputs import Output
from rolesieve.sources.scratch import create_scratch_folder
from rolesieve.sources.tables import Tables

FIRST_HELD_OUT_DAY = date(2024, 4, 1)


def _rename_for_target(target: Target, predictions: DataFrame) -> DataFrame:
    column_mapping = {
        "truth": f"true_{target.column}",
        "predicted": f"predicted_{target.column}",
    }
    return predictions.withColumnsRenamed(column_mapping)


def _train(spark: SparkSession, data_dir: str, target: Target) -> DataFrame:
    version = jobs.train_classifier(
        load_training_set(spark, data_dir), target, Output.temporary(spark)
    )
    predictions = version.parquet("predictions")
    return _rename_for_target(
        target,
        predictions.select("job_id", "truth", "fold", "predicted", "probability"),
    )


def _predict_out_of_fold(
    spark: SparkSession, data_dir: str, target: Target
) -> DataFrame:
    return load_training_set(spark, data_dir).cross_validate(target).predictions


def train_relevance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the relevance classifier, and return its out-of-fold predictions."""
    return _train(spark, data_dir, RELEVANCE)


def train_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the level classifier, and return its out-of-fold predictions."""
    return _train(spark, data_dir, LEVEL)


def fit_relevance_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final relevance classifier and return its coefficients and intercepts."""
    return load_training_set(spark, data_dir).fit(RELEVANCE).coefficients(spark)


def relevance_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 terms with the highest coefficients for each relevance label."""
    return (
        load_training_set(spark, data_dir)
        .fit(RELEVANCE)
        .top_terms(spark, jobs.TOP_TERMS)
    )


def level_signed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most positive and 20 most negative terms by coefficient for each level."""
    return (
        load_training_set(spark, data_dir)
        .fit(LEVEL)
        .signed_terms(spark, jobs.SIGNED_TERMS)
    )


def relevance_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relevance classifier's per-fold and mean F1 scores."""
    return metrics.fold_metrics(
        _predict_out_of_fold(spark, data_dir, RELEVANCE), RELEVANCE.classes
    )


def level_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level classifier's per-fold and mean F1 scores."""
    return metrics.fold_metrics(
        _predict_out_of_fold(spark, data_dir, LEVEL), LEVEL.classes
    )


def relevance_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relevance classifier's precision, recall and F1 per label, pooled across folds."""
    return metrics.class_report(
        _predict_out_of_fold(spark, data_dir, RELEVANCE), RELEVANCE.classes
    )


def level_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level classifier's precision, recall and F1 per level, pooled across folds."""
    return metrics.class_report(
        _predict_out_of_fold(spark, data_dir, LEVEL), LEVEL.classes
    )


def relevance_f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relevance label's F1 score with its 95% confidence interval."""
    return metrics.f1_intervals(
        _predict_out_of_fold(spark, data_dir, RELEVANCE), RELEVANCE.classes
    )


def cascade_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cascade's end-to-end precision, recall and F1, including relevance gate errors."""
    predictions = experiments.cascade_predictions(load_training_set(spark, data_dir))
    return metrics.class_report(predictions, experiments.CASCADE_ANSWERS)


def gate_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the relevance gate's false positives and false negatives."""
    return metrics.gate_audit(
        _predict_out_of_fold(spark, data_dir, RELEVANCE), RELEVANCE.classes
    )


def model_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold confusion matrices of both classifiers."""
    training_set = load_training_set(spark, data_dir)

    def build_confusion_matrix(target: Target) -> DataFrame:
        predictions = training_set.cross_validate(target).predictions
        matrix = metrics.confusion_matrix(predictions, target.classes)
        return matrix.select(F.lit(target.name).alias("model"), "*")

    return union_by_name(training_set.for_both_targets(build_confusion_matrix))


def compare_level_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression and random forest as the level classifier."""
    version = jobs.compare_learners(
        load_training_set(spark, data_dir), LEVEL, Output.temporary(spark)
    )
    return version.csv("comparison")


def cross_validate_with_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold relevance predictions, refitting the vocabulary within each fold."""
    return _rename_for_target(
        RELEVANCE,
        load_training_set(spark, data_dir).cross_validate_with_refit(RELEVANCE),
    )


def out_of_time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict relevance for postings from April 2024 onward with a model trained on earlier ones."""
    tables = Tables(spark, data_dir)
    rows = get_training_rows(load_cleaned_labels(tables))
    predictions = experiments.out_of_time_predictions(
        rows, tables["postings"], tables.lexicons, FIRST_HELD_OUT_DAY
    )
    return _rename_for_target(RELEVANCE, predictions)


def compare_training_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how keeping flagged rows or adding company context affects relevance metrics."""
    tables = Tables(spark, data_dir)
    return experiments.compare_variants(
        load_cleaned_labels(tables), tables.raw, tables.lexicons
    )


def predict_held_back_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the relevance model, then predict labels for rows excluded from training."""
    model_dir = create_scratch_folder(spark)
    load_training_set(spark, data_dir).fit(RELEVANCE).save(spark, model_dir)
    excluded_rows = get_excluded_rows(load_cleaned_labels(Tables(spark, data_dir)))
    predictions = TextClassifier.load(spark, model_dir).predict(excluded_rows)
    return predictions.select(
        "job_id",
        F.col("label").alias("current_label"),
        F.col("predicted").alias("predicted_label"),
        "probability",
        (F.col("label") == F.col("predicted")).alias("agrees"),
    )
