"""Scoring documents for toxicity by the clauses that a finite-state grammar accepts.

Labels adapt the grammar in two ways. They add insulting words and stems to its lexicon, in any
language, and they calibrate how the scores of a document's clauses become a probability.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rolesieve.llm.documents import (
    rows_to_batch,
    doc_id,
    select_id_and_text,
    text_or_empty,
)
from rolesieve.llm.toxicity_grammar import Grammar, Lexicon, english_lexicon
from rolesieve.llm.toxicity_lexicon import LexiconSettings, learn_insults
from rolesieve.operators.frames import filter_without_pushdown, unique_column_name
from rolesieve.operators.ordering import top_k_rows
from rolesieve.session import broadcast
from rolesieve.sources.scratch import materialize

THRESHOLD = 0.3

# The log odds without labels: a constant, and factors for the evidence and for its density.
DEFAULT_COEFFICIENTS = (-4.0, 3.0, 0.0)

_EVIDENCE_SCHEMA = pa.schema(
    {"evidence": pa.float64(), "n_chars": pa.int64(), "clause": pa.string()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar, and the logistic curve from its evidence to a probability."""

    grammar: Grammar = field(default_factory=Grammar)
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and the ``clause`` that weighs most; with no shuffle.

        Only ``text`` is read, and all of it. A null or empty text has no clause and a low score. Of
        tied clauses the first is shown, and repeated rows each get their score. Columns with the
        two names are replaced, the others are kept, and an empty table stays empty.
        """
        found = unique_column_name(docs, "found")
        weighed = _with_evidence(docs, self.grammar, found)
        features = _build_features(
            F.col(found)["evidence"], F.col(found)["n_chars"], F.log1p
        )
        log_odds = sum(
            weight * feature for weight, feature in zip(self.coefficients, features)
        )
        columns = {
            "score": 1 / (1 + F.exp(-log_odds)),
            "clause": F.col(found)["clause"],
        }
        return weighed.withColumns(columns).drop(found)

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """The rows that score below the threshold, with exactly the columns that they came with."""
        scored = self.score(docs.select(F.struct("*").alias("row"), "text"))
        return filter_without_pushdown(scored, F.col("score") < threshold).select(
            "row.*"
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    settings: LexiconSettings = LexiconSettings(),
    lexicon: Lexicon | None = None,
) -> ToxicityModel:
    """Adapt a lexicon, by default the English one, to ``labels`` (``doc_id``, ``toxic``), if any.

    At most ``max_examples`` labelled documents are used, drawn by a hash of their ids. Null labels
    and ids are ignored. An id or a text that is labelled several times counts once, as toxic if any
    label says so.
    """
    lexicon = english_lexicon() if lexicon is None else lexicon
    given = labels.select(
        doc_id().alias("doc_id"), F.col("toxic").cast("boolean")
    ).dropna()
    per_id = given.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
    drawn = top_k_rows(per_id, "doc_id", [F.xxhash64("doc_id")], max_examples)
    labelled = select_id_and_text(docs).join(F.broadcast(drawn), "doc_id")
    examples = materialize(
        labelled.groupBy("text").agg(F.bool_or("toxic").alias("toxic"))
    )
    grammar = Grammar(learn_insults(examples, lexicon, settings), lexicon)

    weighed = _with_evidence(examples, grammar, "found")
    seen = weighed.select("found.evidence", "found.n_chars", "toxic").toArrow()
    evidence, n_chars, toxic = (column.to_numpy() for column in seen.columns)
    features = np.stack(
        np.broadcast_arrays(*_build_features(evidence, n_chars, np.log1p)), axis=1
    )
    return ToxicityModel(grammar, _fit_logistic(features, toxic))


def _build_features(evidence, n_chars, log1p) -> tuple:
    """The curve's inputs, for columns and for arrays alike."""
    return 1.0, log1p(4 * evidence), log1p(2000 * evidence / (n_chars + 100))


def _fit_logistic(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Newton's method with halved steps, under a unit normal prior around the default curve."""
    prior = np.array(DEFAULT_COEFFICIENTS)

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        misfit = np.logaddexp(0, log_odds) - toxic * log_odds
        return misfit.sum() + ((coefficients - prior) ** 2).sum() / 2

    fitted = prior
    for _ in range(50):
        expected = np.exp(-np.logaddexp(0, -features @ fitted))
        slope = features.T @ (expected - toxic) + fitted - prior
        curvature = features.T * (expected * (1 - expected)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(curvature, slope)
        fitted = min((fitted - step / 2**halvings for halvings in range(8)), key=loss)
    return tuple(fitted.round(6).tolist())


def _with_evidence(docs: DataFrame, grammar: Grammar, name: str) -> DataFrame:
    shared = broadcast(docs.sparkSession, grammar)

    def weigh(text: str) -> tuple[float, int, str | None]:
        clauses = list(shared.value.scored_clauses(text))
        _, worst = max(clauses, key=lambda scored: scored[0], default=(0, None))
        return sum(score for score, _ in clauses), len(text), worst

    @F.arrow_udf(from_arrow_schema(_EVIDENCE_SCHEMA))
    def evidence(texts: pa.Array) -> pa.Array:
        return rows_to_batch(
            (weigh(text.as_py()) for text in texts), _EVIDENCE_SCHEMA
        ).to_struct_array()

    return docs.withColumn(name, evidence(text_or_empty()))
