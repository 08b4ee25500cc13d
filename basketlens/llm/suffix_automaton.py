"""Generalised suffix automaton over sequences of integer tokens."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Recognises every run of tokens of a set of sequences.

    ``length[s]`` is the longest run that ends in state ``s``, ``link[s]`` the
    state of its longest suffix that occurs in other places too, and
    ``ends[s]`` the ``(sequence, position)`` pairs at which a sequence's
    prefix ends in ``s``.
    """

    def __init__(self, sequences: Iterable[list[int]] = ()) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [[]]
        for k, tokens in enumerate(sequences):
            state = 0
            for at, token in enumerate(tokens):
                state = self._extend(state, token)
                self.ends[state].append((k, at))

    def _new(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, token: int) -> int:
        """The target of ``state`` on ``token``, as a state of its own whose
        longest run is one longer than that of ``state``."""
        target = self.next[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        state = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, token)
        return state

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each token of a stream, the state and the length of the
        longest run ending there that occurs in the sequences."""
        state = matched = 0
        for token in tokens:
            while state and token not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if token in self.next[state]:
                state, matched = self.next[state][token], matched + 1
            yield state, matched

    def occurrences(self, state: int, matched: int) -> list[tuple[int, int]]:
        """Some ``(sequence, end)`` at which the run of ``matched`` tokens in
        ``state`` occurs; for whole sequences and prefixes, all of them."""
        return self.ends[state] if matched <= self.length[state] else []
