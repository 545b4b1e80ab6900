"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Recognises every substring of the symbol sequences in ``items``.

    A *window* is a substring long enough to count as a match for its item: ``min_length`` symbols
    or the fraction ``min_coverage`` of the item's length, whichever is smaller. The automaton has
    fewer than two states per input symbol.
    """

    def __init__(
        self, items: Sequence[Sequence[int]], min_length: int, min_coverage: float
    ):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for item in items:
            state = _ROOT
            for symbol in item:
                state = self._extend(state, symbol)

        window_lengths = [
            min(min_length, math.ceil(min_coverage * len(item))) for item in items
        ]
        self.shortest_window = min(filter(None, window_lengths), default=min_length)
        self._windows: dict[int, dict[int, list[int]]] = {}
        for item_index, (item, length) in enumerate(zip(items, window_lengths)):
            for state in set(self._window_states(item, length)):
                self._windows.setdefault(state, {}).setdefault(length, []).append(
                    item_index
                )

        # Map each state to the nearest state with windows on its suffix link chain.
        self._marked = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            has_windows = state in self._windows
            self._marked[state] = (
                state if has_windows else self._marked[self._link[state]]
            )

    def windows_in(
        self, symbols: Iterable[int]
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Scan ``symbols`` and yield (start, end, item indices) for each matching window."""
        transitions = self._moves
        link = self._link
        max_length = self._longest
        marked = self._marked
        state, match_length = _ROOT, 0
        for end, symbol in enumerate(symbols, 1):
            while state != _ROOT and symbol not in transitions[state]:
                state = link[state]
                match_length = max_length[state]
            state = transitions[state].get(symbol, _ROOT)
            match_length += state != _ROOT
            output_state = marked[state]
            while output_state != _ROOT:
                for length, item_indices in self._windows[output_state].items():
                    if length <= match_length:
                        yield end - length, end, item_indices
                output_state = marked[link[output_state]]

    def _window_states(self, item: Sequence[int], length: int) -> Iterator[int]:
        state = _ROOT
        for end, symbol in enumerate(item, 1):
            state = self._moves[state][symbol]
            while self._longest[self._link[state]] >= length:
                state = self._link[state]
            if end >= length:
                yield state

    def _extend(self, last: int, symbol: int) -> int:
        """Get or create the state for the longest substring of ``last`` followed by ``symbol``."""
        if symbol in self._moves[last]:
            return self._own_state(last, symbol)
        new_state = self._add({}, _ROOT, self._longest[last] + 1)
        while last >= 0 and symbol not in self._moves[last]:
            self._moves[last][symbol] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._own_state(last, symbol)
        return new_state

    def _own_state(self, source: int, symbol: int) -> int:
        """Return a transition's target state, cloning it if it also holds longer substrings."""
        target = self._moves[source][symbol]
        if self._longest[target] == self._longest[source] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self._link[target], self._longest[source] + 1
        )
        self._link[target] = clone
        while source >= 0 and self._moves[source].get(symbol) == target:
            self._moves[source][symbol] = clone
            source = self._link[source]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1
