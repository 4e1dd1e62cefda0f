"""Concatenate and clean free-text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rolesieve.functions.expressions import ColumnOrName, as_column

# Unicode whitespace and the four ASCII separators. Spark's trim() only removes plain spaces.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

MODEL_TEXT_SEPARATOR = " | "


def or_empty(column: ColumnOrName) -> Column:
    """Cast to string, replacing null with the empty string."""
    return F.coalesce(as_column(column).cast("string"), F.lit(""))


def strip(column: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace; null becomes the empty string."""
    trim_pattern = rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"
    return F.regexp_replace(or_empty(column), trim_pattern, "")


def squeeze(column: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    collapse_pattern = f"{WHITE_SPACE}(?:{WHITE_SPACE}+|(?<! ))"
    return F.trim(F.regexp_replace(column, collapse_pattern, " "))


def is_blank(column: ColumnOrName) -> Column:
    """Return whether the text is empty or only whitespace, or null for null input."""
    return as_column(column).rlike(rf"\A{WHITE_SPACE}*+\z")


def join_fields(separator: str, *fields: ColumnOrName) -> Column:
    """Concatenate fields with ``separator``, treating nulls as empty strings."""
    return F.concat_ws(separator, *map(or_empty, fields))


def search_text(*fields: ColumnOrName) -> Column:
    """Concatenate fields with single spaces and lowercase the result."""
    return F.lower(join_fields(" ", *fields))


def pad_with_spaces(text: ColumnOrName) -> Column:
    """Add a space at each end so a keyword such as ``"hr "`` can match at the text boundaries."""
    return F.concat(F.lit(" "), text, F.lit(" "))


def model_text(*fields: ColumnOrName) -> Column:
    """Build the classifier input text: pipe-separated fields with whitespace collapsed."""
    return squeeze(join_fields(MODEL_TEXT_SEPARATOR, *fields))
