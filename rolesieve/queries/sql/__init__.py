"""DuckDB reference SQL that defines the expected query results independently of the Spark code.

Each file is named for what it computes and reads the input tables as views. ``{{name}}`` expands to
the statement in ``name.sql``. ``{{strip:x}}`` trims whitespace from x, and ``{{squeeze:x}}`` also
collapses internal whitespace.
"""

import re
from importlib.resources import files

_SPACE = r"[\s\pZ\x0b\x1c-\x1f\x85]+"
_FUNCTIONS = {
    "strip": f"regexp_replace(coalesce(%s, ''), '^{_SPACE}|{_SPACE}$', '', 'g')",
    "squeeze": f"trim(regexp_replace(%s, '{_SPACE}', ' ', 'g'), ' ')",
}


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    return expand_placeholders(
        (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_placeholders(template: str) -> str:
    """Expand all placeholders in a SQL template."""

    def expand_match(match: re.Match[str]) -> str:
        name, argument = match.groups()
        return _FUNCTIONS[name] % argument if argument else f"({load_statement(name)})"

    return re.sub(r"\{\{(\w+)(?::(.+?))?\}\}", expand_match, template)
