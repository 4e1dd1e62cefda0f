"""Fit and cross-validate the classifiers on a training set."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.expressions import string_array
from rolesieve.models import softmax
from rolesieve.models.cascade import Cascade
from rolesieve.models.classifier import TextClassifier, with_prediction
from rolesieve.models.features import FeatureSpace, counted_terms
from rolesieve.models.folds import (
    DEFAULT_N_FOLDS,
    SEED,
    count_rows_per_class,
    resolve_n_folds,
    with_stratified_folds,
)
from rolesieve.models.vocabulary import (
    Vocabulary,
    VocabularyRules,
    count_ngrams,
    vocabulary_table,
)
from rolesieve.operators.frames import select_existing, union_by_name
from rolesieve.operators.terms import merge_term_counts
from rolesieve.plans.training_rows import TITLE_COLUMNS, text_columns
from rolesieve.rubric import LABELS, LEVELS
from rolesieve.session import Result, map_concurrently
from rolesieve.sources.lexicons import Lexicons
from rolesieve.sources.scratch import materialize


class TooFewClassesError(ValueError):
    """Raised when the training data has fewer than the two classes a classifier needs."""


class Target(NamedTuple):
    """A column to learn, its possible classes, and whether keyword counts are features."""

    name: str
    column: str
    classes: tuple[str, ...]
    counts_keywords: bool


RELEVANCE = Target("relevance", "label", LABELS, counts_keywords=False)
LEVEL = Target("level", "level", LEVELS, counts_keywords=True)
TARGETS = (RELEVANCE, LEVEL)


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for fitting and validating classifiers."""

    folds: int = DEFAULT_N_FOLDS
    seed: int = SEED
    max_iterations: int = 3_000
    vocabulary: VocabularyRules = field(default_factory=VocabularyRules)


class CrossValidationResult(NamedTuple):
    """Out-of-fold predictions and, if requested, the model fitted on all rows.

    ``predictions`` has each training row's ``job_id``, title, ``fold``, ``truth``, ``predicted``
    and ``probability``. Fold and prediction are null if a class is too small for two folds.
    """

    predictions: DataFrame
    model: TextClassifier | None


def with_null_prediction(df: DataFrame) -> DataFrame:
    """Add null ``predicted`` and ``probability`` columns, for when no model could be fitted."""
    dtypes = {"predicted": "string", "probability": "double"}
    return df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in dtypes.items()}
    )


class TrainingSet:
    """Training data, materialized once and shared by both targets."""

    def __init__(
        self,
        rows: DataFrame,
        lexicons: Lexicons,
        settings: TrainingSettings | None = None,
    ):
        """``rows`` is the output of ``plans.training_rows.get_training_rows``."""
        self.settings = settings or TrainingSettings()
        self._lexicons = lexicons
        self._text_columns = text_columns(rows)
        docs = select_existing(
            rows, ["job_id", *TITLE_COLUMNS, "label", "level", "model_text"]
        )
        self.docs = materialize(docs)
        self._class_sizes = count_rows_per_class(
            self.docs, [target.column for target in TARGETS]
        )
        self._fitting_vocabulary = Lock()

    @property
    def n_rows(self) -> int:
        return sum(self._class_sizes[RELEVANCE.column].values())

    @property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary of all rows, fitted lazily on first access."""
        with self._fitting_vocabulary:
            return self._vocabulary

    def vocabulary_table(self) -> DataFrame:
        """Return the vocabulary terms with the counts used to select them."""
        counts_df = count_ngrams(self.docs, "model_text", self._stop_words)
        return vocabulary_table(counts_df, self.n_rows, self.settings.vocabulary)

    def space(
        self, target: Target, vocabulary: Vocabulary | None = None
    ) -> FeatureSpace:
        """Return the target's feature space, using the vocabulary of all rows by default."""
        keyword_lists = counted_terms(self._lexicons) if target.counts_keywords else {}
        return FeatureSpace(
            vocabulary or self.vocabulary, self._stop_words, keyword_lists
        )

    def classes(self, target: Target) -> tuple[str, ...]:
        """Return the target's classes present in the data, in alphabetical order."""
        return tuple(self._class_sizes[target.column])

    def n_folds(self, target: Target) -> int:
        """Return the configured fold count, capped at the target's smallest class size."""
        return resolve_n_folds(self._class_sizes[target.column], self.settings.folds)

    def examples(self, target: Target) -> DataFrame:
        """Return ``job_id``, title, ``fold``, ``truth``, ``class_index`` and ``features`` per row."""
        labels = self.docs.select(
            "job_id", F.col(target.column).alias("_truth")
        ).distinct()
        folds = with_stratified_folds(
            labels, "_truth", self.n_folds(target), self.settings.seed
        )
        join_condition = [
            F.equal_null("job_id", "_id"),
            F.equal_null("truth", "_truth"),
        ]
        examples = self._examples(self.docs, target, self.space(target))
        joined_df = examples.join(
            folds.withColumnRenamed("job_id", "_id"), join_condition, "left"
        )
        return joined_df.drop("_id", "_truth")

    def fit(self, target: Target) -> TextClassifier:
        """Fit the target's classifier on all rows."""
        return self._fit_on(self.docs, target, self.vocabulary)

    def fit_cascade(self) -> Cascade:
        """Fit both classifiers concurrently on a shared vocabulary."""
        return Cascade(*self.for_both_targets(self.fit))

    def for_both_targets(self, func: Callable[[Target], Result]) -> list[Result]:
        """Apply ``func`` to the relevance and level targets concurrently."""
        return map_concurrently(self.docs.sparkSession, func, TARGETS)

    def cross_validate(
        self, target: Target, also_fit: bool = False, examples: DataFrame | None = None
    ) -> CrossValidationResult:
        """Predict each row with a classifier fitted on the other folds.

        The vocabulary is fitted on all rows. With ``also_fit``, the final model is fitted in the
        same passes over the data. Pass materialized ``examples`` to share them with another learner.
        """
        n_folds = self.n_folds(target)
        if n_folds < 2:
            unscored_df = with_null_prediction(
                self.examples(target).drop("features", "class_index")
            )
            return CrossValidationResult(
                unscored_df, self.fit(target) if also_fit else None
            )
        if examples is None:
            examples = materialize(self.examples(target))
        space = self.space(target)
        held_out = [*range(1, n_folds + 1), *([None] if also_fit else [])]
        weights = self._solve(examples, target, space, held_out)
        oof_probs = F.get(
            softmax.probabilities("features", weights[:n_folds]), F.col("fold") - 1
        )
        predictions = with_prediction(examples, self.classes(target), oof_probs)
        model = self._classifier(target, space, weights[-1]) if also_fit else None
        return CrossValidationResult(predictions.drop("features", "class_index"), model)

    def cross_validate_with_refit(self, target: Target) -> DataFrame:
        """Return out-of-fold predictions, refitting the vocabulary and IDF on each training split.

        Terms are counted once per fold, and each vocabulary sums the other folds' counts. The
        result also has ``n_terms``, the size of the vocabulary used to predict the row.
        """
        n_folds = self.n_folds(target)
        docs = with_stratified_folds(
            self.docs, target.column, n_folds, self.settings.seed
        )
        docs = docs.withColumn("truth", F.col(target.column))
        columns = ("job_id", "truth", "fold", "n_terms", "predicted", "probability")
        if n_folds < 2:
            return (
                with_null_prediction(docs)
                .withColumn("n_terms", F.col("fold"))
                .select(*columns)
            )
        docs = materialize(docs)
        counts_df = materialize(
            count_ngrams(docs, "model_text", self._stop_words, "fold")
        )

        def predict_fold(fold: int) -> DataFrame:
            is_train = F.col("fold") != fold
            train_df = docs.filter(is_train)
            train_counts = merge_term_counts(counts_df.filter(is_train))
            vocab_df = vocabulary_table(
                train_counts, train_df.count(), self.settings.vocabulary
            )
            vocabulary = Vocabulary.from_arrow(vocab_df.toArrow())
            model = self._fit_on(train_df, target, vocabulary)
            predictions = model.predict(docs.filter(~is_train))
            return predictions.withColumn(
                "n_terms", F.lit(len(vocabulary.terms))
            ).select(*columns)

        folds = range(1, n_folds + 1)
        return union_by_name(map_concurrently(docs.sparkSession, predict_fold, folds))

    @property
    def _stop_words(self) -> tuple[str, ...]:
        return self._lexicons.terms("stop_words")

    @cached_property
    def _vocabulary(self) -> Vocabulary:
        return Vocabulary.from_arrow(self.vocabulary_table().toArrow())

    def _examples(
        self, docs: DataFrame, target: Target, space: FeatureSpace
    ) -> DataFrame:
        label = F.col(target.column)
        class_index = F.array_position(string_array(self.classes(target)), label) - 1
        return docs.select(
            *(name for name in docs.columns if name in ("job_id", *TITLE_COLUMNS)),
            label.alias("truth"),
            class_index.cast("int").alias("class_index"),
            space.vector("model_text").alias("features"),
        )

    def _fit_on(
        self, docs: DataFrame, target: Target, vocabulary: Vocabulary
    ) -> TextClassifier:
        space = self.space(target, vocabulary)
        examples = self._examples(docs, target, space).withColumn("fold", F.lit(0))
        return self._classifier(
            target, space, *self._solve(examples, target, space, [None])
        )

    def _solve(
        self,
        examples: DataFrame,
        target: Target,
        space: FeatureSpace,
        held_out: Sequence[int | None],
    ) -> list[np.ndarray]:
        classes = self.classes(target)
        if len(classes) < 2:
            found = ", ".join(classes) or "none"
            raise TooFewClassesError(
                f"The {target.name} model needs two classes; found: {found}"
            )
        return softmax.fit_softmax(
            examples,
            n_rows=self.n_rows,
            n_classes=len(classes),
            width=space.width,
            n_dense=len(space.count_names),
            held_out=held_out,
            max_iterations=self.settings.max_iterations,
        )

    def _classifier(
        self, target: Target, space: FeatureSpace, weights: np.ndarray
    ) -> TextClassifier:
        return TextClassifier(space, self.classes(target), weights, self._text_columns)
