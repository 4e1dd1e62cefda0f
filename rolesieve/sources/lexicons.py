"""The keyword lists and category rules that configure the jobs."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from rolesieve.functions.keywords import CategoryRule
from rolesieve.operators.frames import collect_at_most

# Terms are embedded in query plans as literals, so their number is capped.
MAX_TERMS = 200_000


@dataclass(frozen=True)
class Lexicons:
    """Lowercase terms and category rules, keyed by lexicon name. Missing lexicons are empty."""

    term_lists: Mapping[str, Iterable[str]] = field(default_factory=dict)
    rule_lists: Mapping[str, Iterable[CategoryRule]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Lexicons":
        """Load ``lexicon`` and ``term`` rows. Rules also need ``category`` and ``priority``."""
        terms_df = df.select("lexicon", "term", "category", "priority").dropna(
            subset=["term"]
        )
        term_lists = defaultdict(list)
        rule_lists = defaultdict(list)
        for name, term, category, priority in collect_at_most(
            terms_df, MAX_TERMS, "lexicon terms"
        ):
            term_lists[name].append(term)
            if category is not None and priority is not None:
                rule_lists[name].append(CategoryRule(priority, category, term))
        return cls(dict(term_lists), dict(rule_lists))

    def terms(self, *names: str) -> tuple[str, ...]:
        """Return the distinct terms of the named lexicons, sorted by code point."""
        return tuple(
            sorted({term for name in names for term in self.term_lists.get(name, ())})
        )

    def rules(self, name: str) -> tuple[CategoryRule, ...]:
        """Return the rules of one taxonomy in evaluation order."""
        return tuple(sorted(self.rule_lists.get(name, ())))
