"""Chat template that validates every rendered turn with a round-trip parse.

The grammar is ``(open role separator text close)*``. Within a role or text, the escape character
escapes itself or the first character of a marker; anywhere else it is literal. Each turn is first
rendered without escaping and parsed back. Progressively stricter escaping is applied only if the
round trip fails, so harmless backslashes and hashes are left unchanged.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class GrammarError(ValueError):
    """Raised when text is not a valid sequence of turns."""


class Turn(NamedTuple):
    """A parsed turn, with the offsets of its escaped text in the input."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """Render and parse turns using configurable markers and an escape character."""

    open: str = "### "
    separator: str = ": "
    close: str = "</turn>"
    escape: str = "\\"

    def __post_init__(self) -> None:
        markers = (self.open, self.separator, self.close)
        if len(self.escape) != 1 or not all(markers) or self.escape in "".join(markers):
            raise ValueError(
                "Markers must not be empty or hold the single escape character"
            )

    def render(self, role: str, text: str) -> str:
        """Render a newline-terminated turn at the lowest escaping level that round-trips."""
        for role_pattern, text_pattern in self._escalation:
            fields = (
                role_pattern.sub(self._protect, role),
                text_pattern.sub(self._protect, text),
            )
            rendered = f"{self.open}{self.separator.join(fields)}{self.close}\n"
            if self._recovers(rendered, role, text):
                return rendered
        raise GrammarError(f"No escaping lets this template express a turn of {role!r}")

    def parse(self, rendered: str) -> list[Turn]:
        """Parse text into turns in a single pass, raising ``GrammarError`` on misplaced markers."""
        turns, pos = [], 0
        while pos < len(rendered):
            if not rendered.startswith(self.open, pos):
                raise GrammarError(f"Expected {self.open!r} at {pos}")
            role_start = pos + len(self.open)
            role_end = self._field_end(rendered, role_start, self.separator)
            start = role_end + len(self.separator)
            end = self._field_end(rendered, start, self.close)
            if not rendered.startswith("\n", pos := end + len(self.close)):
                raise GrammarError(f"Expected a line break at {pos}")
            role = rendered[role_start:role_end]
            text = rendered[start:end]
            turns.append(Turn(self.unescape(role), self.unescape(text), start, end))
            pos += 1
        return turns

    def unescape(self, field: str) -> str:
        return self._escaped.sub(r"\1", field)

    def _recovers(self, rendered: str, role: str, text: str) -> bool:
        try:
            return [turn[:2] for turn in self.parse(rendered)] == [(role, text)]
        except GrammarError:
            return False

    def _field_end(self, rendered: str, start: int, terminator: str) -> int:
        for token in self._scanners[terminator].finditer(rendered, start):
            if token[0] == terminator:
                return token.start()
            if not token[0].startswith(self.escape):
                raise GrammarError(f"Unescaped {token[0]!r} at {token.start()}")
        raise GrammarError(f"Expected {terminator!r} after {start}")

    def _protect(self, match: re.Match) -> str:
        return self.escape + match[0]

    @cached_property
    def _initials(self) -> str:
        return f"[{re.escape(self.open[0] + self.separator[0] + self.close[0] + self.escape)}]"

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile(f"{re.escape(self.escape)}({self._initials})")

    @cached_property
    def _scanners(self) -> dict[str, re.Pattern]:
        return {
            terminator: re.compile(
                f"{self._escaped.pattern}|{_build_marker_pattern(terminator, self.open, self.close)}"
            )
            for terminator in (self.separator, self.close)
        }

    @cached_property
    def _escalation(self) -> list[tuple[re.Pattern, re.Pattern]]:
        """The (role, text) patterns for each escaping level. The last level always round-trips."""
        text_markers = (self.open, self.close)
        role_markers = (*text_markers, self.separator)
        levels = [
            (r"\A(?!)", r"\A(?!)"),
            (
                _build_marker_pattern(*role_markers),
                _build_marker_pattern(*text_markers),
            ),
            (
                _build_marker_pattern(*role_markers, self.escape),
                _build_marker_pattern(*text_markers, self.escape),
            ),
            (self._initials, self._initials),
        ]
        return [(re.compile(role), re.compile(text)) for role, text in levels]


def _build_marker_pattern(*markers: str) -> str:
    return "|".join(map(re.escape, markers))
