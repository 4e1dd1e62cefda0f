"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps each word to its possible tags. Five transducers, composed into one, then rewrite a
clause: insults and threats are tagged as attacks, negation and reported speech down-weight them,
and the clause is accepted if it contains exactly one attack, with a higher weight if it also has a
target. The score of a clause is the weight of its best path.
"""

import re
from collections.abc import Iterator, Mapping
from functools import reduce

from rolesieve.llm.transducers import Arc, Transducer

WORD = "word"
INSULT = "insult"
INTENSIFIER = "intensifier"
INTENT = "intent"
VIOLENCE = "violence"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
TARGET = "target"
ABUSE, THREAT = "abuse", "threat"
ATTACKS = (ABUSE, THREAT)
SYMBOLS = (
    WORD,
    INSULT,
    INTENSIFIER,
    INTENT,
    VIOLENCE,
    NEGATION,
    REPORT,
    QUOTE,
    TARGET,
    *ATTACKS,
)

# Maps each word or stem to the weights of its possible tags.
Lexicon = Mapping[str, Mapping[str, float]]

# Common English words for each tag. Other languages use the same format.
ENGLISH = {
    INSULT: """asshole assholes bastard bastards bitch cretin dimwit dumbass halfwit idiot idiotic
        idiots imbecile imbeciles loser losers moron moronic morons scum scumbag stupid""",
    INTENSIFIER: "absolute bloody complete damn fucking such total utter utterly",
    INTENT: "deserve deserves going gonna hope i'll ought shall should want we'll will",
    VIOLENCE: "beat burn choke destroy die hang hurt kill lynch murder punch shoot stab strangle",
    NEGATION: "aren't don't isn't never no nobody not wasn't weren't won't wouldn't",
    REPORT: "according called claimed claims quoted replied reported said says told writes wrote",
    QUOTE: '" “ ” „ « »',
    TARGET: "he he's her him she she's them they they're u you you're your yourself",
}
# English insults that also have a benign meaning, and their prior weight before training on labels.
AMBIGUOUS_INSULTS = """clown disgusting dumb fool freak garbage jerk pathetic pig trash ugly useless
    worthless"""
AMBIGUOUS_WEIGHT = 0.3

INTENSIFIED = 1.5
THREATENED = 2.0
NEGATED = 0.1
REPORTED = 0.15
UNTARGETED_WEIGHTS = {ABUSE: 0.5, THREAT: 0.05}
# Number of following words that an intent word or a negation applies to.
CONTEXT_WINDOW = 3

# A lexicon entry ending in this wildcard matches any longer word with that prefix.
STEM_MARK = "*"

_TOKEN = re.compile(r"\w+(?:'\w+)?|[\"“”„«»]")
_CLAUSE_END = re.compile(r"[.!?;\n]+|\bbut\b")
_PLAIN_WORD_WEIGHTS = {WORD: 1.0}
_MAX_CACHED_WORDS = 500_000


def normalise(text: str) -> str:
    return text.lower().replace("’", "'")


def tokens(normalised_text: str) -> list[str]:
    """Tokenize normalised text into words and quotation marks."""
    return _TOKEN.findall(normalised_text)


def build_lexicon(*languages: Mapping[str, str]) -> Lexicon:
    """Build a lexicon from one or more languages, each mapping tags to their words."""
    lexicon: dict[str, dict[str, float]] = {}
    for language in languages:
        for symbol, words in language.items():
            for word in normalise(words).split():
                lexicon.setdefault(word, {})[symbol] = 1.0
    return lexicon


def english_lexicon(with_insults: bool = True) -> Lexicon:
    """Return the built-in lexicon. Disable ``with_insults`` to rely on learned insults only."""
    if not with_insults:
        return build_lexicon(ENGLISH | {INSULT: ""})
    return {
        **dict.fromkeys(AMBIGUOUS_INSULTS.split(), {INSULT: AMBIGUOUS_WEIGHT}),
        **build_lexicon(ENGLISH),
    }


def insult_transducer() -> Transducer:
    """Build a transducer that tags insults as abuse, up-weighted directly after an intensifier."""
    arcs = []
    for state, weight in (("plain", 1.0), ("stressed", INTENSIFIED)):
        arcs.append(Arc(state, INSULT, ABUSE, "plain", weight))
        arcs.append(Arc(state, INTENSIFIER, WORD, "stressed"))
        arcs.extend(_passthrough_arcs(state, "plain", but=(INSULT, INTENSIFIER)))
    return Transducer("plain", arcs, {"plain": 1.0, "stressed": 1.0})


def threat_transducer() -> Transducer:
    """Build a transducer that tags violent verbs as threats only shortly after an intent word."""
    arcs = []
    for remaining in range(CONTEXT_WINDOW + 1):
        arcs.append(Arc(remaining, INTENT, WORD, CONTEXT_WINDOW))
        arcs.extend(
            _passthrough_arcs(remaining, max(remaining - 1, 0), but=(INTENT, VIOLENCE))
        )
        if remaining:
            arcs.append(Arc(remaining, VIOLENCE, THREAT, 0, THREATENED))
    return Transducer(0, arcs, dict.fromkeys(range(CONTEXT_WINDOW + 1), 1.0))


def negation_transducer() -> Transducer:
    """Build a transducer that down-weights attacks shortly after a negation."""
    arcs = []
    for remaining in range(CONTEXT_WINDOW + 1):
        arcs.append(Arc(remaining, NEGATION, WORD, CONTEXT_WINDOW))
        arcs.extend(
            _passthrough_arcs(
                remaining,
                max(remaining - 1, 0),
                (NEGATION,),
                NEGATED if remaining else 1.0,
            )
        )
    return Transducer(0, arcs, dict.fromkeys(range(CONTEXT_WINDOW + 1), 1.0))


def reported_speech_transducer() -> Transducer:
    """Build a transducer that down-weights attacks inside quotes or after a reporting verb."""
    arcs = [
        Arc("own", REPORT, WORD, "reported"),
        Arc("own", QUOTE, WORD, "quoted"),
        Arc("quoted", QUOTE, WORD, "own"),
        *_passthrough_arcs("own", "own", (REPORT, QUOTE)),
        *_passthrough_arcs("quoted", "quoted", (QUOTE,), REPORTED),
        *_passthrough_arcs("reported", "reported", (), REPORTED),
    ]
    return Transducer("own", arcs, {"own": 1.0, "quoted": 1.0, "reported": 1.0})


def target_transducer() -> Transducer:
    """Build a transducer accepting exactly one attack, at full weight if the clause has a target."""
    arcs, final_weights = [], {}
    for has_target in (False, True):
        for attack in (None, *ATTACKS):
            arcs.append(Arc((attack, has_target), TARGET, TARGET, (attack, True)))
            arcs.extend(
                _passthrough_arcs(
                    (attack, has_target), (attack, has_target), but=(TARGET, *ATTACKS)
                )
            )
        for attack in ATTACKS:
            arcs.append(Arc((None, has_target), attack, attack, (attack, has_target)))
            final_weights[attack, has_target] = (
                1.0 if has_target else UNTARGETED_WEIGHTS[attack]
            )
    return Transducer((None, False), arcs, final_weights)


class Grammar:
    """Clause scorer using the composed transducer, a lexicon (default: English) and learned insults."""

    def __init__(
        self, insults: Mapping[str, float] | None = None, lexicon: Lexicon | None = None
    ):
        self.insults = dict(insults or {})
        self._lexicon = dict(english_lexicon() if lexicon is None else lexicon)
        for entry, weight in self.insults.items():
            self._lexicon[entry] = {**self._lexicon.get(entry, {}), INSULT: weight}
        lengths = {
            len(entry) - 1 for entry in self.insults if entry.endswith(STEM_MARK)
        }
        self._stem_lengths = sorted(lengths, reverse=True)
        stages = (
            insult_transducer(),
            threat_transducer(),
            negation_transducer(),
            reported_speech_transducer(),
            target_transducer(),
        )
        self._machine = reduce(Transducer.compose, stages)
        self._harmless: set[str] = set()

    def scored_clauses(self, text: str) -> Iterator[tuple[float, str]]:
        """Yield the score and lowercased text of each clause that the grammar accepts."""
        text = normalise(text)
        if not (trigger_words := self._cues(text)):
            return
        for clause in _CLAUSE_END.split(text):
            if not trigger_words.isdisjoint(words := tokens(clause)):
                if score := self._machine.best_weight(map(self._readings, words)):
                    yield score, clause.strip()

    def _cues(self, text: str) -> set[str]:
        """Return the words that could be attacks. A clause needs at least one to be accepted."""
        if len(self._harmless) > _MAX_CACHED_WORDS:
            self._harmless.clear()
        trigger_words = set()
        for raw_token in set(text.split()) - self._harmless:
            if matches := [
                word for word in tokens(raw_token) if self._can_attack(word)
            ]:
                trigger_words.update(matches)
            else:
                self._harmless.add(raw_token)
        return trigger_words

    def _can_attack(self, word: str) -> bool:
        tag_weights = self._readings(word)
        return INSULT in tag_weights or VIOLENCE in tag_weights

    def _readings(self, word: str) -> Mapping[str, float]:
        """Look up a word's tag weights by exact match, falling back to the longest matching stem.

        Potential attacks also get the plain-word tag, so each can be scored as the clause's only attack.
        """
        tag_weights = self._lexicon.get(word, {})
        for length in self._stem_lengths:
            if not tag_weights and len(word) > length:
                tag_weights = self._lexicon.get(word[:length] + STEM_MARK, {})
        is_trigger = INSULT in tag_weights or VIOLENCE in tag_weights
        return (
            tag_weights | _PLAIN_WORD_WEIGHTS
            if is_trigger
            else tag_weights or _PLAIN_WORD_WEIGHTS
        )


def _passthrough_arcs(
    source, target, but: tuple[str, ...], attack_weight: float = 1.0
) -> Iterator[Arc]:
    """Yield identity arcs for all symbols not in ``but``, applying ``attack_weight`` to attacks."""
    for symbol in SYMBOLS:
        if symbol not in but:
            yield Arc(
                source,
                symbol,
                symbol,
                target,
                attack_weight if symbol in ATTACKS else 1.0,
            )
