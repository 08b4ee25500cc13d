"""Passages of whole license texts inside documents.

All license texts form one generalised suffix automaton. A document's words
stream through it; long runs that follow each other closely and can come from
the same license are chained into one passage. Licenses borrow from each other,
so a passage counts only if a single license holds all its runs.

The texts are the files of the folder ``license_texts``, named by their label.
"""

from __future__ import annotations

from importlib.resources import files

import numpy as np

from basketlens.llm.common import plain_words
from basketlens.llm.suffix_automaton import SuffixAutomaton


def license_texts() -> dict[str, str]:
    """The license texts that come with the library, by label."""
    folder = files("basketlens.llm").joinpath("license_texts")
    found = sorted((f.name, f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))
    return {name.removesuffix(".txt"): text for name, text in found}


class PassageScanner:
    """Finds passages of license texts in word lists.

    ``least_run``: words a run needs to count. ``most_gap``: foreign words
    between two runs of a passage. ``least_words``: words of the license that a
    passage needs.
    """

    def __init__(self, texts: dict[str, str], least_run: int = 6, most_gap: int = 6, least_words: int = 40) -> None:
        self.least_run, self.most_gap, self.least_words = least_run, most_gap, least_words
        self.labels = list(texts)
        self.ids: dict[bytes, int] = {}
        numbers = [[self.ids.setdefault(w, len(self.ids) + 1) for w in plain_words(t.encode())] for t in texts.values()]
        self.pairs = np.unique([(a << 32) | b for n in numbers for a, b in zip(n, n[1:], strict=False)]).astype(np.int64)
        self.automaton = automaton = SuffixAutomaton(numbers)
        # The licenses that hold a state's runs, one bit each: those of the states it is a suffix of hold them too.
        self.holders = [sum(1 << k for k in {k for k, _ in ends}) for ends in automaton.ends]
        for state in sorted(range(1, len(automaton.link)), key=lambda s: -automaton.length[s]):
            self.holders[automaton.link[state]] |= self.holders[state]

    def _runs(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """Longest runs of license words: start, end, holders; by rising end."""
        ids = np.fromiter((self.ids.get(w, 0) for w in words), np.int64, len(words))
        if len(ids) < self.least_run or not len(self.pairs):
            return []
        codes = (ids[:-1] << 32) | ids[1:]
        known = self.pairs[np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)] == codes
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known, [0]))))
        out = []
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a + 1 >= self.least_run:
                steps = [*self.automaton.matching_statistics(ids[a : b + 1].tolist()), (0, 0)]
                for at, (state, matched) in enumerate(steps[:-1]):
                    if matched >= self.least_run and steps[at + 1][1] <= matched:  # the run can't go on
                        out.append((a + at + 1 - matched, a + at + 1, self.holders[state]))
        return out

    def scan(self, words: list[bytes]) -> list[tuple[int, int, str, float]]:
        """Start, end and label of every passage, and the share of its words
        that are the license's."""
        out = []
        first = last = covered = holders = 0
        for start, end, held in [*self._runs(words), (len(words) + self.most_gap + 1, 0, 0)]:
            if holders & held and start - last <= self.most_gap:
                covered, last, holders = covered + end - max(start, last), end, holders & held
                continue
            if covered >= self.least_words and holders.bit_count() == 1:
                out.append((first, last, self.labels[holders.bit_length() - 1], covered / (last - first)))
            first, last, covered, holders = start, end, end - start, held
        return out
