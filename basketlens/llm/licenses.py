"""License notices in documents.

The notices' words form one generalised suffix automaton. A document's words
stream through it, which gives at every word the longest run of notice words
that ends there. Long runs are placed in the notices they come from; runs of
one notice that follow each other in order are chained, so that a notice with
edits, gaps or line marks inside still counts by the share of it that is
covered. Notices of different licenses can be nearly the same; one counts only
where the words stand that set it apart from the others. Passages of whole
license texts are found as well (``license_passages``).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from basketlens.llm.common import map_texts, plain_words
from basketlens.llm.license_passages import PassageScanner, license_texts
from basketlens.llm.suffix_automaton import SuffixAutomaton

#: Short phrases that name a license: each place where the words stand counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Passages of common license texts and notices, with the license they show.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
    "with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "is licensed under the gnu general public license version 3": "gpl-3",
    "is licensed under the gnu general public license version 2": "gpl-2",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
    "the free software foundation": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
    "published by the free software foundation": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu library general public license as "
    "published by the free software foundation": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as "
    "published by the free software foundation": "agpl",
    "is licensed under the gnu lesser general public license version 3": "lgpl-3",
    "is licensed under the gnu affero general public license version 3": "agpl-3",
    "permission is granted to copy distribute and or modify this document under the terms of the gnu free "
    "documentation license": "gfdl",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to "
    "alter it and redistribute it freely subject to the following restrictions": "zlib",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license": "boost",
    "distributed under the boost software license version 1 0": "boost",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl",
    "the contents of this file are subject to the terms of the common development and distribution license": "cddl",
    "the contents of this file are subject to the mozilla public license version 1 1": "mpl-1.1",
    "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to "
    "this software to the public domain worldwide": "cc0",
    "has waived all copyright and related or neighboring rights to this work": "cc0",
    "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it "
    "is allowed as long as the name is changed": "wtfpl",
    "this font software is licensed under the sil open font license version 1 1": "ofl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
}


class LicenseScanner:
    """Finds phrases and notices in word lists.

    ``least_run``: words a run needs to support a notice. ``least_cover``:
    share of a notice's words the chained runs need to cover.
    """

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], least_run: int = 3, least_cover: float = 0.75) -> None:
        self.least_run, self.least_cover = least_run, least_cover
        self.labels = [*phrases.values(), *notices.values()]
        texts = [plain_words(t.encode()) for t in (*phrases, *notices)]
        self.sizes = [len(t) for t in texts]
        self.n_phrases = len(phrases)
        self.ids = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t), 1)}
        self.automaton = automaton = SuffixAutomaton([[self.ids[w] for w in t] for t in texts])
        # Places of each state's runs: those of the states that it is a suffix of belong to it.
        self.places = [list(x) for x in automaton.ends]
        for state in sorted(range(1, len(automaton.link)), key=lambda s: -automaton.length[s]):
            self.places[automaton.link[state]] += self.places[state]
        self.apart = {k: self._differences(k, texts) for k in range(self.n_phrases, len(texts))}
        self.shortest = min([*self.sizes[: self.n_phrases], least_run])

    def _differences(self, k: int, texts: list[list[bytes]]) -> list[list[bytes]]:
        """For each other license's notice that would pass for notice ``k``: the
        stretches of ``k``, with a word on either side, where the two differ."""
        own, out = texts[k], []
        for j in range(self.n_phrases, len(texts)):
            if self.labels[j] != self.labels[k]:
                match = SequenceMatcher(None, own, texts[j], autojunk=False)
                same = sum(b.size for b in match.get_matching_blocks() if b.size >= self.least_run)
                if same + self.least_run > self.least_cover * len(own):
                    steps = [(a, b) for kind, a, b, _, _ in match.get_opcodes() if kind != "equal" and (a < b or 0 < a < len(own))]
                    if steps:
                        out.append([b" %b " % b" ".join(own[max(0, a - 1) : b + 1]) for a, b in steps])
        return out

    def runs(self, words: list[bytes]) -> list[tuple[int, list[int]]]:
        """Stretches of notice vocabulary long enough to matter: start, ids."""
        ids = np.fromiter(map(self.ids.get, words, [0] * len(words)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids != 0, [0]))))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        return [(a, ids[a:b].tolist()) for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True)]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], dict[str, float], list[tuple[int, int, str]]]:
        """Phrase places ``(start, label)``, the best cover per label found in
        notices, and the notices' spans ``(start, end, label)``."""
        phrases: list[tuple[int, str]] = []
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for start, ids in self.runs(words):
            steps = [*self.automaton.matching_statistics(ids), (0, 0)]
            for at, (state, matched) in enumerate(steps[:-1]):
                up = state
                while up > 0:  # every suffix of the run: a phrase may end inside a longer match
                    for k, end in self.automaton.ends[up]:
                        if k < self.n_phrases and end == self.sizes[k] - 1 and self.sizes[k] <= (matched if up == state else self.automaton.length[up]):
                            phrases.append((start + at + 1 - self.sizes[k], self.labels[k]))
                    up = self.automaton.link[up]
                if matched >= self.least_run and steps[at + 1][1] <= matched:  # the run can't go on
                    for k, end in self.places[state]:
                        if k >= self.n_phrases:
                            pieces.setdefault(k, []).append((start + at, end, matched))
        cover: dict[str, float] = {}
        spans = []
        for k, found in pieces.items():
            taken: list[tuple[int, int]] = []  # in rising order, none overlaps another
            for share, start, end in self._chains(found, self.sizes[k]):
                at = bisect_left(taken, (end,))
                if at and taken[at - 1][1] > start:
                    continue
                text = b" %b " % b" ".join(words[start:end])
                if all(any(x in text for x in near) for near in self.apart[k]):
                    label = self.labels[k]
                    cover[label] = max(share, cover.get(label, 0.0))
                    insort(taken, (start, end))
                    spans.append((start, end, label))
        return sorted(phrases), cover, sorted(spans)

    def _chains(self, found: list[tuple[int, int, int]], size: int) -> list[tuple[float, int, int]]:
        """Shares of one notice that runs in rising order cover within twice its
        length, if large enough, with the words from the first to the last of
        them; the largest share first, then the shortest stretch. ``found``
        holds (last word in the text, last word in the notice, length), in text
        order."""
        whole = []
        chains: list[tuple[int, int, int, int]] = []  # end in text, end in notice, words covered, start in text
        for end, there, length in found:
            chains = [c for c in chains if end - c[3] < 2 * size]
            covered, start = length, end - length + 1
            for c in chains:
                new = min(length, there - c[1], end - c[0])
                if there > c[1] and (c[2] + new, c[3]) > (covered, start):
                    covered, start = c[2] + new, c[3]
            chains.append((end, there, covered, start))
            if covered >= self.least_cover * size:
                whole.append((covered / size, start, end + 1))
        return sorted(whole, key=lambda c: (-c[0], c[2] - c[1], c[1]))


@lru_cache(maxsize=4)
def _scanners(phrases: tuple, notices: tuple, texts: tuple) -> tuple[LicenseScanner, PassageScanner]:
    return LicenseScanner(dict(phrases), dict(notices)), PassageScanner(dict(texts))


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
    texts: dict[str, str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """License signs of every document, as ``phrases`` (start word and label of
    each phrase place), ``spans`` (start, end and label of each covered
    notice and each passage of a license text), ``n_words``, and ``cover`` (the
    largest share of a notice found, or of a passage's words that are the
    license's; 1 if a phrase stands in the text).

    ``phrases`` and ``notices`` map lower-case words to labels, ``texts`` maps
    labels to whole license texts; they default to ``PHRASES``, ``NOTICES`` and
    the texts that come with the library. A null or empty text has no words and no
    signs. Other columns are ignored.
    """
    whole = license_texts() if texts is None else texts
    wanted = tuple((phrases or PHRASES).items()), tuple((notices or NOTICES).items()), tuple(whole.items())

    def scan(batches):
        scanner, passages = _scanners(*wanted)
        for batch in batches:
            out = {id_col: batch[id_col], "n_words": [], "phrases": [], "spans": [], "cover": []}
            for text in batch[text_col]:
                words = plain_words(text)
                places, cover, spans = scanner.scan(words)
                found = passages.scan(words)
                out["n_words"].append(len(words))
                out["phrases"].append([{"start": a, "label": x} for a, x in places])
                out["spans"].append([{"start": a, "end": b, "label": x} for a, b, x in sorted(spans + [f[:3] for f in found])])
                out["cover"].append(1.0 if places else max([*cover.values(), *(f[3] for f in found)], default=0.0))
            yield out

    schema = (
        f"{id_col} {dict(docs.dtypes)[id_col]}, n_words long, phrases array<struct<start:long,label:string>>, "
        "spans array<struct<start:long,end:long,label:string>>, cover double"
    )
    return map_texts(docs, (id_col, text_col), scan, schema)
