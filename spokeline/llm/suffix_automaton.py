"""Generalized suffix automaton over multiple token sequences (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Automaton that accepts every token substring of the input sequences. State 0 is the empty substring.

    Attributes:
        ends: For each state, the ``(sequence, stop)`` end positions of its substrings.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._longest = [0]
        self._suffix = [-1]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for index, sequence in enumerate(sequences):
            for state, stop in self.matching_statistics(sequence):
                for suffix_state in self.suffixes(state):
                    self.ends[suffix_state].append((index, stop))

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self._moves
        max_lengths = self._longest
        suffix_links = self._suffix
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield ``state`` and every state along its suffix links, excluding the root."""
        while state > 0:
            yield state
            state = self._suffix[state]

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add({}, self._longest[state] + 1, 0)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._suffix[state]
        if state >= 0:
            self._suffix[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state reached on ``token``, cloning it if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self._longest[state] + 1, self._suffix[target]
        )
        self._suffix[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._suffix[state]
        return clone

    def _add(
        self, transitions: dict[int, int], max_length: int, suffix_link: int
    ) -> int:
        self._moves.append(transitions)
        self._longest.append(max_length)
        self._suffix.append(suffix_link)
        return len(self._moves) - 1
