"""Two-stage cascade classifier: a relevance gate, then a level model for relevant postings."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolesieve.functions.expressions import string_array
from rolesieve.functions.text import MODEL_TEXT_SEPARATOR, join_fields
from rolesieve.models import softmax
from rolesieve.models.classifier import ModelBundleError, TextClassifier, best_class
from rolesieve.models.features import COUNT_NAMES
from rolesieve.plans.training_rows import resolve_training_columns
from rolesieve.rubric import EXCLUDE
from rolesieve.session import map_concurrently

PREDICTION_COLUMNS = {
    "relevant": "boolean",
    "relevance_prediction": "string",
    "relevance_probabilities": "map<string,double>",
    "message": "string",
    "prediction": "string",
    "probabilities": "map<string,double>",
}
PREDICTION_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PREDICTION_COLUMNS.items()
)
REJECTION_MESSAGE = (
    "This posting was classified as '%s', so it gets no AI-integration level."
)


@dataclass(frozen=True)
class Cascade:
    """A relevance model and a level model. Out-of-scope postings deliberately get no level."""

    gate: TextClassifier
    level: TextClassifier
    rejected: tuple[str, ...] = (EXCLUDE,)

    def __post_init__(self) -> None:
        if (actual := self.level.space.count_names) != COUNT_NAMES:
            raise ModelBundleError(
                f"The level model's keyword counts are {actual}, not {COUNT_NAMES}"
            )

    @classmethod
    def load(cls, spark: SparkSession, gate_path: str, level_path: str) -> "Cascade":
        """Load and validate both model bundles."""
        paths = [gate_path, level_path]
        return cls(
            *map_concurrently(
                spark, lambda path: TextClassifier.load(spark, path), paths
            )
        )

    def fields_among(self, columns: Collection[str]) -> list[str]:
        """Resolve the training fields against ``columns``, raising if the two models disagree."""
        gate_fields = resolve_training_columns(self.gate.text_columns, columns)
        if (
            level_fields := resolve_training_columns(self.level.text_columns, columns)
        ) != gate_fields:
            raise ModelBundleError(
                f"The gate reads {gate_fields}, but the level model reads {level_fields}"
            )
        return gate_fields

    def require_exactly(self, fields: Sequence[str]) -> None:
        """Raise unless the serving ``fields`` exactly match the models' training fields."""
        if (training_fields := self.fields_among(fields)) != list(fields):
            raise ModelBundleError(
                f"The models read {training_fields}, not {list(fields)}"
            )

    def answer_postings(self, postings_df: DataFrame) -> DataFrame:
        """Build ``model_text`` from the training columns and add predictions with ``answer``."""
        text = join_fields(
            MODEL_TEXT_SEPARATOR, *self.fields_among(postings_df.columns)
        )
        return self.answer(postings_df.withColumn("model_text", text)).drop(
            "model_text"
        )

    def answer(self, df: DataFrame) -> DataFrame:
        """Add ``PREDICTION_COLUMNS`` to batch or streaming ``model_text`` rows, without a shuffle."""
        gate_probs, level_probs = (
            F.map_from_arrays(string_array(model.classes), F.get("_both", index))
            for index, model in enumerate((self.gate, self.level))
        )
        is_relevant = F.col("relevant")
        rejection_message = F.format_string(REJECTION_MESSAGE, "relevance_prediction")
        predictions_df = (
            df.withColumn("_both", self._probabilities())
            .withColumn("relevance_probabilities", gate_probs)
            .withColumn("relevance_prediction", best_class("relevance_probabilities"))
            .withColumn("relevant", ~F.col("relevance_prediction").isin(*self.rejected))
            .withColumn("message", F.when(~is_relevant, rejection_message))
            .withColumn("probabilities", F.when(is_relevant, level_probs))
            .withColumn("prediction", best_class("probabilities"))
        )
        return predictions_df.select(*df.columns, *PREDICTION_COLUMNS)

    def _probabilities(self) -> Column:
        gate, level = self.gate, self.level
        vector = level.space.vector("model_text")
        if not level.space.extends(gate.space):
            gate_probs = softmax.probabilities(
                gate.space.vector("model_text"), [gate.weights]
            )
            return F.concat(gate_probs, softmax.probabilities(vector, [level.weights]))
        # Models trained together share a vocabulary, so both can use the same feature vector.
        padded_gate_weights = np.insert(
            gate.weights, [-1] * len(COUNT_NAMES), 0.0, axis=1
        )
        return softmax.probabilities(vector, [padded_gate_weights, level.weights])
