"""Infer string formats as probabilistic automata (Carrasco and Oncina, 1994).

The examples are stored in a prefix tree. Starting at the root, each state is merged into an earlier
state if a statistical test cannot distinguish the two. Fixed prefixes remain as chains of states,
while random parts collapse into loops.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

_STOP = ""
# Smoothing: once a state observes a character, the rest of its class gets a small probability.
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
)
_CHAR_TO_CLASS = {
    symbol: char_class for char_class in _CHAR_CLASSES for symbol in char_class
}


class _State:
    """A prefix tree node for sorted ``examples`` with a common prefix of length ``depth``.

    Children are built lazily, so a long example is never held in memory as a full chain of nodes.
    """

    def __init__(self, examples: list[str], depth: int = 0):
        self._examples, self._depth = examples, depth
        self.counts = Counter(example[depth : depth + 1] for example in examples)

    @cached_property
    def children(self) -> dict[str, _State]:
        child_depth = self._depth + 1
        groups = groupby(self._examples, itemgetter(slice(self._depth, child_depth)))
        return {
            symbol: _State([*group], child_depth)
            for symbol, group in groups
            if symbol != _STOP
        }


@dataclass(frozen=True)
class FormatAutomaton:
    """Maps each state and symbol to a log2 probability and a next state. The initial state is 0.

    ``edge_symbols`` holds the first and last symbols of the examples.
    """

    moves: tuple[dict[str, tuple[float, int]], ...]
    shortest_example: int
    edge_symbols: frozenset[str]

    @classmethod
    def infer(
        cls, examples: Sequence[str], significance: float = 0.01
    ) -> FormatAutomaton:
        """Fit an automaton to one or more examples. A lower ``significance`` merges more states."""
        state_ids = {_State(sorted(examples)): 0}
        while frontier := [
            (parent, symbol, child)
            for parent in state_ids
            for symbol, child in parent.children.items()
            if child not in state_ids
        ]:
            parent, symbol, state = max(
                frontier, key=lambda edge: edge[2].counts.total()
            )
            compatible = [
                other
                for other in state_ids
                if _are_compatible(other, state, significance)
            ]
            if compatible:
                # Low-count states match any state; prefer a self-loop as the simplest hypothesis.
                target = max(
                    compatible,
                    key=lambda other: (other is parent, _log_likelihood(other, state)),
                )
                parent.children[symbol] = target
                _merge_states(target, state)
            else:
                state_ids[state] = len(state_ids)
        transitions = tuple(_moves(state, state_ids) for state in state_ids)
        edge_symbols = frozenset(
            "".join(example[:1] + example[-1:] for example in examples)
        )
        return cls(transitions, min(map(len, examples)), edge_symbols)

    @property
    def alphabet(self) -> set[str]:
        """All symbols that have a transition in the automaton."""
        return set().union(*self.moves) - {_STOP}

    def log2_stop(self, state: int) -> float:
        """Return the log2 probability that a string ends in ``state``."""
        return self.moves[state].get(_STOP, (-math.inf, state))[0]

    def log2_probability(self, text: str) -> float:
        """Return the log2 probability of exactly ``text``, or ``-inf`` if it is not accepted."""
        total, state = 0.0, 0
        for symbol in (*text, _STOP):
            if symbol not in self.moves[state]:
                return -math.inf
            log_prob, state = self.moves[state][symbol]
            total += log_prob
        return total


def _are_compatible(target: _State, candidate: _State, significance: float) -> bool:
    """Check that frequencies agree within the Hoeffding bound in both states and their successors."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(target, candidate)]
    while stack:
        left, right = stack.pop()
        n, m = left.counts.total(), right.counts.total()
        bound = scale * (n**-0.5 + m**-0.5)
        if bound < 1:
            symbols = left.counts.keys() | right.counts.keys()
            if any(
                abs(left.counts[x] / n - right.counts[x] / m) > bound for x in symbols
            ):
                return False
        if m > scale * scale:
            shared_symbols = left.children.keys() & right.children.keys()
            stack += [(left.children[x], right.children[x]) for x in shared_symbols]
    return True


def _log_likelihood(target: _State, candidate: _State) -> float:
    """Return the log-likelihood of the candidate's symbol counts under the target's distribution."""
    probs = _smoothed_probabilities(target)
    return sum(
        n * math.log(probs.get(symbol, 1e-9)) for symbol, n in candidate.counts.items()
    )


def _merge_states(target: _State, source: _State) -> None:
    stack = [(target, source)]
    while stack:
        dst, src = stack.pop()
        dst.counts.update(src.counts)
        for symbol, child in src.children.items():
            if symbol in dst.children:
                stack.append((dst.children[symbol], child))
            else:
                dst.children[symbol] = child
        src.children.clear()


def _smoothed_probabilities(state: _State) -> dict[str, float]:
    """Return symbol probabilities, spreading one pseudocount over each observed character class."""
    classes = {
        _CHAR_TO_CLASS[symbol] for symbol in state.counts if symbol in _CHAR_TO_CLASS
    }
    weights = state.counts + Counter(
        {x: 1 / len(char_class) for char_class in classes for x in char_class}
    )
    total = state.counts.total() + len(classes)
    return {symbol: weight / total for symbol, weight in weights.items()}


def _moves(state: _State, state_ids: dict[_State, int]) -> dict[str, tuple[float, int]]:
    def get_next_state(symbol: str) -> int:
        if symbol not in state.counts:
            symbol = max(_CHAR_TO_CLASS[symbol], key=state.counts.__getitem__)
        return state_ids[state.children.get(symbol, state)]

    return {
        symbol: (math.log2(p), get_next_state(symbol))
        for symbol, p in _smoothed_probabilities(state).items()
    }
