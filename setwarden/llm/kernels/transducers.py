"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

# (output symbol, weight, next state)
Arc = tuple[str, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer with integer state ids, where 0 is the start state."""

    alphabet: Sequence[str]
    arcs: dict[tuple[int, str], list[Arc]]
    final_weights: list[float]

    @classmethod
    def build(
        cls,
        alphabet: Sequence[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer from the states reachable from `start`.

        `transition` returns the outgoing arcs for a state and an input symbol.
        """
        states, state_ids, arcs = [start], {start: 0}, {}
        for state in states:
            for symbol in alphabet:
                outgoing_arcs = arcs[state_ids[state], symbol] = []
                for output, weight, next_state in transition(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    outgoing_arcs.append((output, weight, state_ids[next_state]))
        return cls(alphabet, arcs, [float(final_weight(state)) for state in states])

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into `other`."""

        def transition(state: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for intermediate, weight, next_state in self.arcs[state[0], symbol]:
                for output, other_weight, other_next_state in other.arcs[
                    state[1], intermediate
                ]:
                    yield output, weight * other_weight, (next_state, other_next_state)

        def final_weight(state: tuple[int, int]) -> float:
            return self.final_weights[state[0]] * other.final_weights[state[1]]

        return self.build(self.alphabet, (0, 0), transition, final_weight)

    def total_weight(self, symbols: Iterable[tuple[str, float]]) -> float:
        """Return the total weight of all paths that consume `symbols`.

        Each symbol is paired with a rewrite weight, applied to arcs that output a different symbol.
        """
        state_weights = {0: 1.0}
        for symbol, rewrite_weight in symbols:
            next_weights: dict[int, float] = defaultdict(float)
            for state, prefix_weight in state_weights.items():
                for output, weight, next_state in self.arcs[state, symbol]:
                    symbol_weight = rewrite_weight if output != symbol else 1
                    next_weights[next_state] += prefix_weight * weight * symbol_weight
            state_weights = next_weights
        return sum(
            weight * self.final_weights[state]
            for state, weight in state_weights.items()
        )
