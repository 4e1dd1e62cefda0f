"""Expression helpers shared by the other column functions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def literal(value: object, data_type: str) -> Column:
    """Build a single constant of ``data_type`` from a list or dict of any size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def string_array(values: Iterable[str]) -> Column:
    """Build a constant ``array<string>`` column."""
    return literal(list(values), "array<string>")


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"
