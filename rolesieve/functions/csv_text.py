"""Parse and render CSV text stored in a column.

Spark's CSV source maps columns by position and silently repairs malformed records. Files returned
by labellers have varying headers and must be rejected entirely if malformed, so they are parsed
here instead.

Lines end in LF or CRLF. A leading byte order mark and empty lines are ignored. A field that starts
with a quote extends to its closing quote, and any trailing text is appended to the value. Quotes
elsewhere are treated as literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rolesieve.functions.expressions import ColumnOrName, as_column
from rolesieve.functions.text import or_empty

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_SKIPPED_PREFIX = rf"(?:\A{BYTE_ORDER_MARK})?+(?:\r?\n)*+"
_LINE = rf"{_SKIPPED_PREFIX}(?!\z)({_RECORD})(?:\r?\n|\z)"


def leading_lines_pattern(n_lines: int) -> str:
    """Build a regex that matches the first ``n_lines`` lines of a file if all are complete."""
    return rf"(?:{_SKIPPED_PREFIX}{_RECORD}\r?\n){{{n_lines}}}"


def csv_lines(content: ColumnOrName) -> Column:
    """Split CSV content into its raw header and records, stopping at an unclosed quote."""
    return F.regexp_extract_all(content, F.lit(rf"\G{_LINE}"), 1)


def ends_inside_quotes(content: ColumnOrName) -> Column:
    """Return whether the file is truncated inside a quoted field."""
    return ~as_column(content).rlike(rf"\A(?:{_LINE})*+{_SKIPPED_PREFIX}\z")


def csv_fields(line: ColumnOrName) -> Column:
    """Split a line from ``csv_lines`` into unquoted field values."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def render_csv_line(*values: ColumnOrName) -> Column:
    """Render the values as one RFC 4180 line, without a line terminator."""
    return F.array_join(
        F.transform(F.array(*map(or_empty, values)), _quote_if_needed), ","
    )


def _quote_if_needed(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)
