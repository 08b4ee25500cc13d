"""Passages that an earlier document holds already.

A word is removed if it lies in a window of ``window`` words whose sequence
also starts in a document with a smaller id. Comparing every window of the
corpus would move many times its size, so neighbouring windows travel as one:
the least hash among the eight-word runs inside a window is its anchor, and
windows in a row with the same anchor form a segment. Equal windows have equal
anchors, and a repeated passage consists of the same segments wherever it
stands, except at its two ends.

Segments are compared whole first; a segment that an earlier document holds is
repeated throughout. Only segments that share an anchor but differ can still
have some windows in common. Those are taken apart, once per distinct segment,
and their windows compared one by one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.bloom import PARTS, bit_places, blocks_for, collect_filter, filter_parts
from basketlens.llm.common import map_texts, spaced_words, stored

#: Words in the runs that anchors are chosen from.
RUN = 8
#: Distinct words whose hashes a Python worker keeps.
KEPT_WORDS = 1_000_000
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


@lru_cache(maxsize=2)
def _powers(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Powers of both bases and of their inverses, modulo 2**64."""
    run = lambda base: np.multiply.accumulate(np.append(np.ones(1, np.uint64), np.full(size, base, np.uint64)))
    return [(run(b), run(pow(b, -1, 1 << 64))) for b in _BASES]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordSequence:
    """Hashes any run of words of a text in constant time."""

    def __init__(self, words: list[bytes]) -> None:
        self.size = len(words)
        values = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
        self.powers = _powers(max(1 << 12, 1 << self.size.bit_length()))
        self.sums = []
        for lane, (power, _) in enumerate(self.powers):
            self.sums.append(np.concatenate((np.zeros(1, np.uint64), np.cumsum((_mix(values) if lane else values) * power[: self.size], dtype=np.uint64))))

    def spans(self, starts: np.ndarray, lengths: np.ndarray | int, lane: int) -> np.ndarray:
        """One of two independent 64-bit hashes of each run of words."""
        sums = self.sums[lane]
        return _mix((sums[starts + lengths] - sums[starts]) * self.powers[lane][1][starts])

    def segments(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows and anchor of each segment."""
        n, run = self.size - window + 1, min(RUN, window)
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        least, width, wanted = self.spans(np.arange(self.size - run + 1), run, 0), 1, window - run + 1
        while 2 * width <= wanted:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        anchors = np.minimum(least[:n], least[wanted - width : wanted - width + n])
        starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        return starts, np.diff(starts, append=n), anchors[starts]


def _owned(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Digest of a segment in one certain document."""
    return hashes ^ _mix(ids.astype(np.uint64))[:, None]


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text", most_filter_bits: int = 1 << 31
) -> DataFrame:
    """Keep each passage in the document with the smallest id only.

    Returns the columns of ``docs``, the text being the kept words joined by
    single spaces, plus ``n_words`` (before) and ``n_removed``, which replace
    columns of these names. Words are separated by ASCII white space and
    compared as written. A null or empty text has no words and comes back
    empty. Ids are integers that name documents; rows without one are neither
    searched nor changed but for white space. ``most_filter_bits`` bounds a
    broadcast filter; a fuller one costs time but never changes the result.
    """
    spark = docs.sparkSession
    named = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def cut(batches):
        for batch in batches:
            ids, parts = [], []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                words = WordSequence(spaced_words(text))
                starts, n, anchors = words.segments(window)
                ids.append(np.full(len(starts), doc))
                parts.append((starts, n, anchors, *(words.spans(starts, n + window - 1, k) for k in (0, 1))))
            start, n, anchor, h1, h2 = (np.concatenate(x) for x in zip(*parts, strict=True))
            yield {"id": np.concatenate(ids), "start": start, "n": n, "anchor": anchor.view(np.int64), "h1": h1.view(np.int64), "h2": h2.view(np.int64)}

    segments = stored(map_texts(named, ("id", "text"), cut, "id long, start int, n int, anchor long, h1 long, h2 long"))
    distinct = segments.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.first("anchor").alias("anchor"))
    distinct = stored(distinct)
    repeated = stored(distinct.where("last > first").select("h1", "h2", "first"))
    copies = segments.join(repeated, ["h1", "h2"]).where("id > first").select("id", "start", "n")

    shared = stored(distinct.groupBy("anchor").count().where("count > 1").select("anchor"))
    mixed = stored(distinct.join(shared, "anchor", "left_semi").select("h1", "h2", "first"))
    blocks = blocks_for(16 * mixed.count(), most_filter_bits)

    def put_in(batches):
        places = [np.empty(0, np.uint64)]
        for batch in batches:
            hashes = np.stack([batch[c].to_numpy().view(np.uint64) for c in ("h1", "h2")], axis=1)
            places.append(bit_places(_owned(hashes, batch["first"].to_numpy()), blocks))
        yield filter_parts(np.unique(np.concatenate(places)), np.empty(0, np.uint64))

    suspects = spark.sparkContext.broadcast(collect_filter(map_texts(mixed, ("h1", "h2", "first"), put_in, PARTS, lists=False), blocks))

    def take_apart(batches):
        for batch in batches:
            ids, parts = [], []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                words = WordSequence(spaced_words(text))
                starts, n, _ = words.segments(window)
                hashes = np.stack([words.spans(starts, n + window - 1, k) for k in (0, 1)], axis=1)
                held = suspects.value.holds(_owned(hashes, np.full(len(starts), doc)))
                starts, n = starts[held], n[held]
                at = np.repeat(starts - np.concatenate(([0], n.cumsum()[:-1])) if len(n) else starts, n) + np.arange(n.sum())
                ids.append(np.full(len(at), doc))
                parts.append((at, *(words.spans(at, window, k) for k in (0, 1))))
            at, h1, h2 = (np.concatenate(x) for x in zip(*parts, strict=True))
            yield {"id": np.concatenate(ids), "start": at, "h1": h1.view(np.int64), "h2": h2.view(np.int64)}

    windows = stored(map_texts(named, ("id", "text"), take_apart, "id long, start int, h1 long, h2 long"))
    again = windows.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    again = stored(again.where("last > first").select("h1", "h2", "first"))
    single = windows.join(again, ["h1", "h2"]).where("id > first").select("id", "start", F.lit(1).alias("n"))
    marks = copies.union(single).groupBy(F.col("id").alias("id of the document"))
    marks = marks.agg(F.collect_list(F.struct("start", "n")).alias("repeated_windows"))

    old = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    joined = docs.select(*old).join(stored(marks), F.col(id_col) == F.col("id of the document"), "left").drop("id of the document")

    def rewrite(batches):
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, marks in zip(batch[text_col].to_pylist(), batch["repeated_windows"].to_pylist(), strict=True):
                words = spaced_words(text)
                n_words.append(len(words))
                if marks:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, [m["start"] for m in marks], 1)
                    np.add.at(edges, [m["start"] + m["n"] + window - 1 for m in marks], -1)
                    words = [words[i] for i in np.flatnonzero(edges.cumsum()[:-1] == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            yield {**batch, text_col: texts, "n_words": n_words, "n_removed": n_removed}

    fields = ", ".join(f"`{c}` {t}" for c, t in docs.select(*old).dtypes)
    return map_texts(joined, joined.columns, rewrite, f"{fields}, n_words long, n_removed long", lists=False)
