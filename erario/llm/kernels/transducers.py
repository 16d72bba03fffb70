"""Weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

import numpy as np

State = Hashable
# (output symbol, next state, weight)
Arc = tuple[int, State, float]


@dataclass(frozen=True)
class Automaton:
    """A weighted automaton with one transition matrix per symbol. State 0 is the start state."""

    transitions: np.ndarray
    final: np.ndarray

    def weight(self, symbols: Iterable[int]) -> float:
        """Return the total weight of all paths that consume ``symbols``, multiplying weights along each path."""
        state_weights = np.eye(1, len(self.final))[0]
        for symbol in symbols:
            state_weights = state_weights @ self.transitions[symbol]
        return float(state_weights @ self.final)


@dataclass(frozen=True)
class Transducer:
    """A transducer defined by its start state, outgoing arcs per state and input symbol, and final weights."""

    start: State
    arcs: Callable[[State, int], Iterable[Arc]]
    final: Callable[[State], float] = lambda state: 1.0

    def then(self, other: "Transducer") -> "Transducer":
        """Compose this transducer with ``other``, which takes this one's output as its input."""

        def arcs(state_pair: State, symbol: int) -> Iterable[Arc]:
            for intermediate_symbol, self_state, self_weight in self.arcs(
                state_pair[0], symbol
            ):
                for output_symbol, other_state, other_weight in other.arcs(
                    state_pair[1], intermediate_symbol
                ):
                    yield output_symbol, (
                        self_state,
                        other_state,
                    ), self_weight * other_weight

        return Transducer(
            (self.start, other.start),
            arcs,
            lambda pair: self.final(pair[0]) * other.final(pair[1]),
        )

    def compile(self, n_symbols: int) -> Automaton:
        """Compile the reachable states into an automaton over input symbols below ``n_symbols``, ignoring outputs."""
        states = [self.start]
        state_ids = {self.start: 0}
        edges = []
        for state_id, state in enumerate(states):
            for symbol in range(n_symbols):
                for _, next_state, weight in self.arcs(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    edges.append((symbol, state_id, state_ids[next_state], weight))
        transitions = np.zeros((n_symbols, len(states), len(states)))
        for symbol, source, target, weight in edges:
            transitions[symbol, source, target] += weight
        return Automaton(transitions, np.array([self.final(state) for state in states]))
