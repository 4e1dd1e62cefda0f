"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path, and the maximum is taken across paths (max-times semiring).
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping
from typing import NamedTuple


class Arc(NamedTuple):
    source: Hashable
    read: str
    write: str
    target: Hashable
    weight: float = 1.0


class Transducer:
    """A weighted transducer defined by a start state, arcs and final-state weights."""

    def __init__(
        self, start: Hashable, arcs: Iterable[Arc], finals: Mapping[Hashable, float]
    ):
        self.start = start
        self.finals = dict(finals)
        self._leaving: dict[Hashable, dict[str, list[Arc]]] = defaultdict(dict)
        for arc in arcs:
            self._leaving[arc.source].setdefault(arc.read, []).append(arc)

    def compose(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which reads this transducer's output. Keep only reachable states."""
        state_pairs = [(self.start, other.start)]
        arcs = []
        final_weights = {}
        state_ids = {state_pairs[0]: 0}
        for state_id, (left_state, right_state) in enumerate(state_pairs):
            if left_state in self.finals and right_state in other.finals:
                final_weights[state_id] = (
                    self.finals[left_state] * other.finals[right_state]
                )
            for left_arc in (
                arc
                for symbol_arcs in self._leaving[left_state].values()
                for arc in symbol_arcs
            ):
                for right_arc in other._leaving[right_state].get(left_arc.write, ()):
                    if (pair := (left_arc.target, right_arc.target)) not in state_ids:
                        state_ids[pair] = len(state_pairs)
                        state_pairs.append(pair)
                    weight = left_arc.weight * right_arc.weight
                    arcs.append(
                        Arc(
                            state_id,
                            left_arc.read,
                            right_arc.write,
                            state_ids[pair],
                            weight,
                        )
                    )
        return Transducer(0, arcs, final_weights)

    def best_weight(self, lattice: Iterable[Mapping[str, float]]) -> float:
        """Return the Viterbi score for per-position symbol weights, or 0 if no path is accepted."""
        state_weights = {self.start: 1.0}
        for symbol_weights in lattice:
            next_weights: dict[Hashable, float] = {}
            for state, path_weight in state_weights.items():
                for symbol, weight in symbol_weights.items():
                    for arc in self._leaving[state].get(symbol, ()):
                        if (
                            total := path_weight * weight * arc.weight
                        ) > next_weights.get(arc.target, 0):
                            next_weights[arc.target] = total
            state_weights = next_weights
        final_scores = (
            weight * self.finals.get(state, 0)
            for state, weight in state_weights.items()
        )
        return max(final_scores, default=0.0)
