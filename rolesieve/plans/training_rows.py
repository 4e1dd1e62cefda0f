"""Select labelled rows for training and build their model input text."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolesieve.functions.text import (
    MODEL_TEXT_SEPARATOR,
    join_fields,
    model_text,
    strip,
)
from rolesieve.operators.frames import MissingColumnError, filter_without_pushdown
from rolesieve.plans.corrections import with_targets
from rolesieve.plans.label_reports import REVIEW_FLAG
from rolesieve.rubric import LABELS

TITLE_COLUMNS = ("title_for_agent", "title")

# Model text fields in concatenation order, each with its accepted column aliases.
MODEL_TEXT_FIELDS = (
    TITLE_COLUMNS,
    ("job_skill_names",),
    ("description_for_agent", "description"),
    ("company_industry_names",),
    ("company_specialities_for_agent", "company_specialities"),
    ("company_description_for_agent", "company_description"),
)

# Review flag values meaning that a row needs no further review.
UNFLAGGED_VALUES = ("no", "false", "0", "nan", "none", "")


def text_columns(labelled: DataFrame) -> tuple[str, ...]:
    """Return the columns used to build this table's model text."""
    present = (
        [name for name in names if name in labelled.columns]
        for names in MODEL_TEXT_FIELDS
    )
    if columns := tuple(names[0] for names in present if names):
        return columns
    raise MissingColumnError(f"No text column among {', '.join(labelled.columns)}")


def resolve_training_columns(
    training_fields: Sequence[str], columns: Collection[str]
) -> list[str]:
    """Resolve a model's training fields to input columns, in order; raise if any is missing."""
    aliases = {name: names for names in MODEL_TEXT_FIELDS for name in names}
    matches = {
        field: [name for name in (field, *aliases.get(field, ())) if name in columns]
        for field in training_fields
    }
    if missing := [field for field, names in matches.items() if not names]:
        raise MissingColumnError(
            f"The model needs {', '.join(missing)}, which the input lacks"
        )
    return [names[0] for names in matches.values()]


def posting_model_text() -> Column:
    """Build an archived posting's model text; the features need no whitespace normalization."""
    return join_fields(MODEL_TEXT_SEPARATOR, "title", "description")


def get_training_rows(cleaned: DataFrame, keep_flagged: bool = False) -> DataFrame:
    """Return rows with a valid label, adding targets and ``model_text``.

    Rows flagged for review are excluded unless ``keep_flagged`` is set.
    """
    return _with_model_text(
        filter_without_pushdown(
            with_targets(cleaned), _is_trainable(cleaned, keep_flagged)
        )
    )


def get_excluded_rows(cleaned: DataFrame) -> DataFrame:
    """Return the rows that ``get_training_rows`` excludes by default, with the same schema."""
    return _with_model_text(
        filter_without_pushdown(
            with_targets(cleaned), ~_is_trainable(cleaned, keep_flagged=False)
        )
    )


def _is_trainable(cleaned: DataFrame, keep_flagged: bool) -> Column:
    is_valid = F.col("label").isin(*LABELS)
    if keep_flagged or REVIEW_FLAG not in cleaned.columns:
        return is_valid
    return is_valid & F.lower(strip(REVIEW_FLAG)).isin(*UNFLAGGED_VALUES)


def _with_model_text(df: DataFrame) -> DataFrame:
    return df.withColumn("model_text", model_text(*text_columns(df)))
