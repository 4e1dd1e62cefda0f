"""Parse numbers and timestamps from dirty text, and compute and format ratios."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rolesieve.functions.expressions import ColumnOrName, as_column

MILLIS_PER_DAY = 86_400_000


def whole_number(text: ColumnOrName, max_digits: int = 18) -> Column:
    """Parse digits as a ``bigint``, allowing the ``.0`` spreadsheets append; null if invalid."""
    digits = F.regexp_extract(text, rf"\A([0-9]{{1,{max_digits}}})(?:\.0)?\z", 1)
    return digits.try_cast("bigint")


def decimal_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional fractional part as a ``double``; null if invalid."""
    return F.regexp_extract(text, r"\A[0-9]+(?:\.[0-9]+)?\z", 0).try_cast("double")


def epoch_millis(text: ColumnOrName) -> Column:
    """Parse a listing time as Unix epoch milliseconds; null if invalid."""
    return whole_number(text, max_digits=13)


def utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(millis / MILLIS_PER_DAY).cast("int"))


def clock_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour without converting to the session time zone."""
    extractors = (F.year, F.month, F.day, F.hour)
    return F.make_timestamp_ntz(
        *(extract(timestamp) for extract in extractors), F.lit(0), F.lit(0)
    )


def drop_point_zero(code: ColumnOrName, only: Sequence[str] | None = None) -> Column:
    """Normalize codes that were written as floats.

    By default, every ``.0`` is removed. If ``only`` is given, just those codes are normalized.
    """
    normalized = F.replace(code, F.lit(".0"), F.lit(""))
    if only is None:
        return normalized
    code = as_column(code)
    return F.when(
        code.isin([f"{known_code}.0" for known_code in only]), normalized
    ).otherwise(code)


def weighted_sum(weights: Mapping[str, int]) -> Column:
    """Return the weighted sum of the columns named in ``weights``."""
    return sum((F.col(name) * weight for name, weight in weights.items()), F.lit(0))


def sum_if(condition: Column, amount: ColumnOrName = "n") -> Column:
    """Sum ``amount`` over the rows that match the condition, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(amount))), F.lit(0))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(value: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``value`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(value, total) * 100


def format_count(count: ColumnOrName) -> Column:
    """Format a count with commas as thousands separators."""
    return F.format_number(count, 0)


def format_percent(percentage: ColumnOrName) -> Column:
    """Format a percentage with one decimal place and a percent sign, rounding half to even."""
    return F.concat(F.format_number(percentage, 1), F.lit("%"))
