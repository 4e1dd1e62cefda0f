"""Prediction, explanation and persistence for a fitted text classifier."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolesieve.functions.expressions import ColumnOrName, string_array
from rolesieve.functions.text import model_text
from rolesieve.models import softmax
from rolesieve.models.features import FeatureSpace, vector_entries
from rolesieve.models.vocabulary import MAX_VOCABULARY, Vocabulary
from rolesieve.operators.frames import create_literal_df
from rolesieve.operators.ordering import top_per_group
from rolesieve.plans.training_rows import resolve_training_columns
from rolesieve.sources.storage import HadoopPath, read_parquet

INTERCEPT = "(intercept)"

# A bundle is a directory with a table of one row per term, and a metadata file that is written last.
TERMS_TABLE = "terms"
DESCRIPTION_FILE = "model.json"
_TERMS_SCHEMA = "term string, term_index int, idf double, coefficients array<double>"


class ModelBundleError(ValueError):
    """Raised when a saved model is missing, incomplete or incompatible."""


def best_class(probabilities: ColumnOrName) -> Column:
    """Return the most probable class in a class-to-probability map; ties go to the first key."""
    values = F.map_values(probabilities)
    position = F.array_position(values, F.array_max(values)).cast("int")
    return F.get(F.map_keys(probabilities), position - 1)


def best_probability(probabilities: ColumnOrName) -> Column:
    """Return the probability of the class selected by ``best_class``."""
    return F.array_max(F.map_values(probabilities))


def with_prediction(
    df: DataFrame, classes: Sequence[str], probabilities: Column
) -> DataFrame:
    """Add the top class as ``predicted``, and its ``probability``, from a class probability array."""
    probs_df = df.withColumn(
        "_p", F.map_from_arrays(string_array(classes), probabilities)
    )
    prediction_cols = {
        "predicted": best_class("_p"),
        "probability": best_probability("_p"),
    }
    return probs_df.withColumns(prediction_cols).drop("_p")


@dataclass(frozen=True, eq=False)
class TextClassifier:
    """A fitted softmax text classifier and its feature space. Classes are in alphabetical order."""

    space: FeatureSpace
    classes: tuple[str, ...]
    weights: np.ndarray
    text_columns: tuple[str, ...]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``probability`` to a DataFrame with a ``model_text`` column."""
        vector = self.space.vector("model_text")
        return with_prediction(
            df, self.classes, softmax.probabilities(vector, [self.weights])[0]
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Predict from exactly the columns the model was trained on, which ``df`` must contain.

        Also adds ``text_chars`` (the text length) and ``n_known`` (the in-vocabulary term count).
        """
        text = model_text(*resolve_training_columns(self.text_columns, df.columns))
        vectors_df = df.withColumn("_text", text).withColumn(
            "_vector", self.space.vector("_text")
        )
        size_cols = {
            "text_chars": F.length("_text"),
            "n_known": F.size(vector_entries("_vector")),
        }
        probabilities = softmax.probabilities("_vector", [self.weights])[0]
        predictions_df = with_prediction(
            vectors_df.withColumns(size_cols), self.classes, probabilities
        )
        return predictions_df.drop("_text", "_vector")

    def term_coefficients(self, spark: SparkSession) -> DataFrame:
        """Return ``class_name``, ``term`` and ``coefficient`` for each class and vocabulary term."""
        by_class = F.map_from_arrays(string_array(self.classes), "coefficients")
        exploded_cols = F.explode(by_class).alias("class_name", "coefficient")
        coefficients_df = self._terms_table(spark).select("term", exploded_cols)
        return coefficients_df.select("class_name", "term", "coefficient")

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return ``term_coefficients`` plus the class intercepts, centered to sum to 0."""
        intercepts = (self.weights[:, -1] - self.weights[:, -1].mean()).tolist()
        rows = [
            (name, INTERCEPT, value)
            for name, value in zip(self.classes, intercepts, strict=True)
        ]
        schema = "class_name string, term string, coefficient double"
        return self.term_coefficients(spark).union(
            create_literal_df(spark, rows, schema)
        )

    def signed_terms(self, spark: SparkSession, top_n: int) -> DataFrame:
        """Return each class's highest- (``positive``) and lowest-weighted (``negative``) terms."""
        directions = F.explode(
            F.create_map(*map(F.lit, ("positive", -1, "negative", 1)))
        )
        signed_df = self.term_coefficients(spark).select(
            "*", directions.alias("direction", "sign")
        )
        order_by = [F.col("coefficient") * F.col("sign"), "term"]
        ranked_df = top_per_group(
            signed_df, ["class_name", "direction"], order_by, top_n
        )
        return ranked_df.select(
            "class_name", "direction", "place", "term", "coefficient"
        )

    def top_terms(self, spark: SparkSession, top_n: int) -> DataFrame:
        """Return the ``top_n`` terms with the largest coefficients for each class."""
        positive_df = self.signed_terms(spark, top_n).filter(
            F.col("direction") == "positive"
        )
        return positive_df.drop("direction")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a bundle to a new directory. It contains only data, so loading it runs no code."""
        self._terms_table(spark).coalesce(1).write.parquet(f"{path}/{TERMS_TABLE}")
        n_terms = len(self.space.vocabulary.terms)
        metadata = {
            "classes": self.classes,
            "text_columns": self.text_columns,
            "n_terms": n_terms,
            "count_names": self.space.count_names,
            "count_coefficients_and_intercept": self.weights[:, n_terms:].tolist(),
            "counted_terms": dict(self.space.counted),
            "stop_words": self.space.stop_words,
        }
        HadoopPath(spark, f"{path}/{DESCRIPTION_FILE}").create_text(
            json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a bundle, raising ``ModelBundleError`` if its parts are missing or inconsistent."""
        for part in (DESCRIPTION_FILE, TERMS_TABLE):
            if not HadoopPath(spark, f"{path}/{part}").exists():
                raise ModelBundleError(f"The model bundle {path} has no {part}")
        metadata_json = HadoopPath(spark, f"{path}/{DESCRIPTION_FILE}").read_text()
        terms_df = read_parquet(spark, f"{path}/{TERMS_TABLE}", schema=_TERMS_SCHEMA)
        try:
            return cls._from_parts(
                json.loads(metadata_json), terms_df.limit(MAX_VOCABULARY + 1).toArrow()
            )
        except (KeyError, ValueError) as exc:
            raise ModelBundleError(
                f"The model bundle {path} is damaged: {exc}"
            ) from exc

    @classmethod
    def _from_parts(cls, metadata: dict, terms: pa.Table) -> "TextClassifier":
        if len(terms) != metadata["n_terms"]:
            raise ValueError(f"it has {len(terms)} of {metadata['n_terms']} terms")
        keyword_lists = {
            name: tuple(keywords)
            for name, keywords in metadata["counted_terms"].items()
        }
        space = FeatureSpace(
            Vocabulary.from_arrow(terms), tuple(metadata["stop_words"]), keyword_lists
        )
        if list(space.count_names) != metadata["count_names"]:
            raise ValueError(
                "its keyword counts are not in the order of its keyword lists"
            )
        flat_weights = (
            terms.sort_by("term_index")["coefficients"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        term_weights = flat_weights.reshape(len(terms), len(metadata["classes"])).T
        weights = np.hstack(
            [term_weights, metadata["count_coefficients_and_intercept"]]
        )
        return cls(
            space, tuple(metadata["classes"]), weights, tuple(metadata["text_columns"])
        )

    def _terms_table(self, spark: SparkSession) -> DataFrame:
        n_terms = len(self.space.vocabulary.terms)
        offsets = np.arange(n_terms + 1) * len(self.classes)
        term_weights = pa.ListArray.from_arrays(
            offsets, self.weights[:, :n_terms].T.ravel()
        )
        return self.space.vocabulary.to_table(spark, coefficients=term_weights)
