"""Passages of benchmark items inside documents.

An item counts as found where ``window`` of its words stand in a document in
the same order (a shorter item where all of its words do). This is a set
containment join with a prefix filter: to contain a window, a text has to
contain every pair of neighbouring words in it, so the window only needs to be
looked for where its rarest pair stands. Pairs are ranked by how often the
documents hold them. What the pair finds is bounded by its position and the
text's length, then compared word by word.

Benchmarks are read in blocks of bounded size; every block is sent to the
tasks and meets all documents, so neither side is ever paired or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import map_texts, plain_words

#: Bytes of benchmark text in one block.
BLOCK_BYTES = 16_000_000
#: Pairs of a text that are looked up in one go.
PAIRS_AT_ONCE = 1 << 16
#: Words after which no more texts are taken into a group.
WORDS_AT_ONCE = 100_000


class WindowIndex:
    """The windows of a block of items, each under its rarest word pair.

    All of it is NumPy arrays over the items' words, at a few bytes a word:
    different windows are known by sorted hashes, each with the place of its
    words, which decide whether a text really holds it.
    """

    def __init__(self, items: list[tuple[object, bytes]], window: int) -> None:
        self.ids: dict[bytes, int] = {}
        numbers = [[self.ids.setdefault(w, len(self.ids) + 1) for w in plain_words(text)] for _, text in items]
        self.names = sorted({item for item, _ in items if item is not None})
        known = {item: i for i, item in enumerate(self.names)}
        sizes = np.array([len(n) for n in numbers], np.int64)
        self.words = np.fromiter(chain.from_iterable(numbers), np.int32, int(sizes.sum()))
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(self.words))
        length = np.repeat(np.minimum(sizes, window), sizes)
        self._starts = np.flatnonzero(left >= length)
        self._lengths = length[self._starts]
        # A one-word window has one pair, of its word and nothing.
        self._codes = (self.words.astype(np.int64) << 32) | np.where((left > 1) & (length > 1), np.append(self.words[1:], 0), 0)
        self.pairs = np.unique(self._codes[(left > 1) | (length == 1)])
        owner = np.repeat([known.get(item, len(known)) for item, _ in items], sizes)[self._starts].astype(np.int64)
        self._name_windows(owner)

    def _name_windows(self, owner: np.ndarray) -> None:
        """Sort the windows by hash, equal ones as one, with their items."""
        for self.seed in count(1):
            hashes = _hashes(self.words, self._starts, self._lengths, self.seed)
            self.hashes, first, name = np.unique(hashes, return_index=True, return_inverse=True)
            self.places, self.sizes = self._starts[first].astype(np.int32), self._lengths[first].astype(np.int32)
            if _equal(self.words, self._starts, self._lengths, self.words, self.places[name], self.sizes[name]).all():
                break  # no two different windows share a hash
        held = np.unique(name.astype(np.int64) * (len(self.names) + 1) + owner)
        window, item = np.divmod(held, len(self.names) + 1)
        self.items = item.astype(np.int32)
        self.first_item = np.searchsorted(window, np.arange(len(self.hashes) + 1)).astype(np.int32)

    def number_all(self, texts: list[list[bytes]]) -> np.ndarray:
        """The numbers of all texts' words: 0 for words that no item holds and
        after each text, so that nothing is found across two texts."""
        words = chain.from_iterable(chain(t, (b"",)) for t in texts)
        return np.fromiter(map(self.ids.get, words, repeat(0)), np.int64)

    def found_pairs(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position, and place in ``pairs``, of each indexed pair in a text."""
        known = np.flatnonzero(numbers)
        after = np.append(numbers[1:], 0)[known]
        every = np.concatenate([(numbers[known] << 32) | after, numbers[known] << 32])
        at = np.searchsorted(self.pairs, every)
        at[at == len(self.pairs)] = 0
        held = np.flatnonzero(self.pairs[at] == every) if len(self.pairs) else np.empty(0, np.int64)
        # The last word's two pairs are the same one.
        held = held[~((held < len(known)) & (np.append(after, after)[held] == 0))] if len(held) else held
        return np.append(known, known)[held], at[held]

    def rank(self, counts: np.ndarray) -> None:
        """Put every window under its pair with the least count: what is kept
        for a pair are the offsets in, and lengths of, windows it stands for."""
        order = np.empty(len(counts), np.int64)
        order[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        pair = np.minimum(np.searchsorted(self.pairs, self._codes), max(0, len(self.pairs) - 1))
        best, offset = pair[self._starts], np.zeros(len(self._starts), np.int64)
        for k in range(1, int(self._lengths.max(initial=1)) - 1):
            inside = np.flatnonzero(k < self._lengths - 1)
            other = pair[self._starts[inside] + k]
            rarer = order[other] < order[best[inside]]
            best[inside[rarer]], offset[inside[rarer]] = other[rarer], k
        base = int(self._lengths.max(initial=1)) + 1
        rest, length = np.divmod(np.unique((best * base + offset) * base + self._lengths), base)
        pair, offset = np.divmod(rest, base)
        self.offsets, self.lengths = offset.astype(np.int32), length.astype(np.int32)
        self.first_offset = np.searchsorted(pair, np.arange(len(self.pairs) + 1)).astype(np.int32)
        del self._starts, self._lengths, self._codes

    def find(self, texts: list[list[bytes]]) -> list[tuple[list[dict], list]]:
        """For each text, the stretches of words that lie in occurring windows,
        and the items found. All texts go through the arrays as one."""
        numbers = self.number_all(texts)
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])
        edges, windows = np.zeros(len(numbers) + 1, np.int64), [np.empty(0, np.int64)]
        positions, pairs = self.found_pairs(numbers)
        for a in range(0, len(positions), PAIRS_AT_ONCE):
            starts, lengths, found = self._windows_at(numbers, positions[a : a + PAIRS_AT_ONCE], pairs[a : a + PAIRS_AT_ONCE])
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + lengths, -1)
            windows.append(np.unique((np.searchsorted(first, starts, "right") - 1) * len(self.hashes) + found))
        out: list[tuple[list[dict], list]] = [([], []) for _ in texts]
        turns = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(edges[:-1]) > 0, [0]))))
        for text, start, end in zip(np.searchsorted(first, turns[::2], "right") - 1, turns[::2], turns[1::2], strict=True):
            out[text][0].append({"start": int(start - first[text]), "end": int(end - first[text])})
        held: dict[int, set[int]] = {}
        for at in np.unique(np.concatenate(windows)).tolist():
            text, window = divmod(at, len(self.hashes))
            held.setdefault(text, set()).update(self.items[self.first_item[window] : self.first_item[window + 1]].tolist())
        for text, items in held.items():
            out[text][1].extend(self.names[i] for i in items if i < len(self.names))
        return out

    def _windows_at(self, numbers: np.ndarray, positions: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length and place in ``hashes`` of the windows that stand
        around the given pairs of a text."""
        first = self.first_offset[pairs].astype(np.int64)
        many = self.first_offset[pairs + 1] - first
        each = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        starts, lengths = np.repeat(positions, many) - self.offsets[each], self.lengths[each]
        fits = (starts >= 0) & (starts + lengths <= len(numbers))
        starts, lengths = starts[fits], lengths[fits]
        hashes = _hashes(numbers, starts, lengths, self.seed)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        alike = self.hashes[at] == hashes
        starts, lengths, at = starts[alike], lengths[alike], at[alike]
        same = _equal(numbers, starts, lengths, self.words, self.places[at], self.sizes[at])
        return starts[same], lengths[same], at[same]


def _hashes(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each run of ``lengths`` words from ``starts`` on."""
    out = np.full(len(starts), seed, np.uint64)
    for k in range(int(lengths.max(initial=0))):
        inside = np.flatnonzero(k < lengths)
        mixed = (out[inside] ^ words[starts[inside] + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out[inside] = mixed ^ (mixed >> np.uint64(32))
    return out


def _equal(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, others: np.ndarray, places: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Whether each run of ``words`` is the same as the one of ``others``."""
    same = lengths == sizes
    for k in range(int(lengths.max(initial=0))):
        inside = np.flatnonzero(same & (k < lengths))
        same[inside] = words[starts[inside] + k] == others[places[inside] + k]
    return same


def _groups(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The texts' words, some texts at a time."""
    group, size = [], 0
    for text in texts:
        group.append(plain_words(text))
        size += len(group[-1])
        if size >= WORDS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def _pair_counts(docs: DataFrame, index, size: int, text_col: str) -> np.ndarray:
    """How often the documents hold each pair of a block."""

    def count_pairs(batches):
        sums = np.zeros(size, np.int64)
        for batch in batches:
            for texts in _groups(batch[text_col]):
                np.add.at(sums, index.value.found_pairs(index.value.number_all(texts))[1], 1)
        held = np.flatnonzero(sums)
        yield {"pair": held, "n": sums[held]}

    rows = map_texts(docs, (text_col,), count_pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[rows["pair"]] = rows["n"]
    return counts


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside an occurrence of a
    window) and ``items`` (sorted ids of the items found, as strings).

    ``benchmark`` has ``item_id`` and ``text``. Null and empty texts on either
    side have no words and find nothing; items without an id mark words but
    aren't listed. ``doc_id`` names a document: repeated rows give one row.
    Other columns are ignored; an empty benchmark leaves all documents clean.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text")).where("length(text) > 0")
    n_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    kind = dict(docs.dtypes)[id_col]
    schema = f"{id_col} {kind}, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        index = WindowIndex([(r["item_id"], bytes(r["text"])) for r in rows], window)
        index.rank(_pair_counts(docs, spark.sparkContext.broadcast(index), len(index.pairs), text_col))
        shared = spark.sparkContext.broadcast(index)

        def scan(batches, shared=shared):
            for batch in batches:
                out = {id_col: batch[id_col], "n_words": [], "spans": [], "items": []}
                for texts in _groups(batch[text_col]):
                    out["n_words"] += map(len, texts)
                    for spans, held in shared.value.find(texts):
                        out["spans"].append(spans)
                        out["items"].append(held)
                yield out

        part = map_texts(docs, (id_col, text_col), scan, schema)
        found = part if found is None else found.union(part)
    merged = found.groupBy(id_col).agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    # Spans of several blocks may overlap: count each word once, in order.
    n_hit = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["end"]))).alias("n"),
            F.greatest(done["end"], s["end"]).alias("end"),
        ),
        lambda done: done["n"],
    )
    return merged.select(id_col, "n_words", n_hit.alias("n_hit"), "items")


def is_contaminated() -> Column:
    """A document is contaminated if at least a twentieth of its words is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))
