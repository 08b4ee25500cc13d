"""Scores documents with a language model learned from the corpus itself.

The model is a context tree over the bytes of a text's words, joined by single
spaces and closed by a newline. It holds every context of the training texts, so
it grows with them: it stays a table, weighed a branch at a time, and never has
to fit in one place. A unigram word model with add-one smoothing
gives the score to compare it with. Both learn from all training texts.

Texts are read in blocks. A block's distinct contexts travel as one compressed
list per sector, a fixed share of all branches, and their probabilities come back
the same way, in the same order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import map_texts, spaced_words, stored
from basketlens.llm.context_tree import ContextTree, Places, branch_of, gram_codes, starts

#: Ends every text, as a token of its own; no word can hold it.
END = b"\n"
#: The most frequent words' counts are sent to the tasks; others are joined.
COMMON_WORDS, COMMON_BYTES = 1 << 17, 64
#: Bytes of text turned into numbers at a time.
CHUNK_BYTES = 1_500_000
#: Bytes of text whose contexts are looked up together; each is asked for once.
BLOCK_BYTES = 16_000_000
#: Parts that the tree's branches are dealt to.
SECTORS = 1 << 10
#: Grams that are weighed together, or one branch if that has more.
BRANCH_GRAMS = 100_000


def _tokens(text: bytes | None) -> list[bytes]:
    return [*spaced_words(text.lower() if text else None), END]


def _chunks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Lists of texts of about ``CHUNK_BYTES``."""
    chunk, size = [], 0
    for t in texts:
        chunk.append(t)
        size += len(t)
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _joined(tokens: list[bytes]) -> bytes:
    return b" ".join(tokens[:-1]) + END


def _merged(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in rising order, with the sums of their counts."""
    order = np.argsort(grams, kind="stable")
    grams, n = grams[order], n[order]
    at = starts(grams)
    return grams[at], np.add.reduceat(n, at) if len(at) else n


def _by_sector(texts: list[bytes], learned: list[bool]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct grams, how often the texts to learn from hold each,
    and where each sector's grams start. They are ordered by sector."""
    grams, n = np.empty(0, np.uint64), np.empty(0, np.int64)
    flags = iter(learned)
    for chunk in _chunks(texts):
        codes, sizes = gram_codes(chunk)
        codes <<= np.uint64(1)
        codes |= np.repeat(np.fromiter(flags, np.uint64, len(chunk)), sizes)
        codes.sort()
        at = starts(codes >> np.uint64(1))
        times = np.add.reduceat((codes & np.uint64(1)).astype(np.int64), at)
        grams, n = _merged(np.append(grams, codes[at] >> np.uint64(1)), np.append(n, times))
    sector = (((branch_of(grams) * np.uint64(2654435761)) & np.uint64(0xFFFFFFFF)) >> np.uint64(22)).astype(np.uint16)
    order = np.argsort(sector, kind="stable")
    return grams[order], n[order], np.searchsorted(sector[order], np.arange(SECTORS + 1))


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers; like bytes of all of them lie side by side."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def _unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _pack_logs(logs: np.ndarray) -> bytes:
    """Three of the four bytes of every number: 16 significant bits."""
    rounded = (logs.astype(np.float32).view(np.uint32) + np.uint32(128)) & np.uint32(0xFFFFFF00)
    return _pack(rounded)


def _pack_grams(grams: np.ndarray) -> bytes:
    return _pack(np.diff(grams, prepend=np.uint64(0)))


def _unpack_grams(data: bytes, size: int) -> np.ndarray:
    return _unpack(data, size, np.uint64).cumsum(dtype=np.uint64)


def _branches(grams: np.ndarray) -> Iterator[slice]:
    """Slices that hold whole branches, of up to ``BRANCH_GRAMS`` or one branch."""
    edges, start = np.append(starts(branch_of(grams)), len(grams)), 0
    while start < len(grams):
        last = np.searchsorted(edges, start + BRANCH_GRAMS, "right") - 1
        end = int(edges[max(last, np.searchsorted(edges, start, "right"))])
        yield slice(start, end)
        start = end


def _rows(batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        for values in zip(*batch.values(), strict=True):
            yield dict(zip(batch, values, strict=True))


def _byte_counts(lists: DataFrame) -> np.ndarray:
    """How often each byte value stands in the training texts."""

    def count(batches):
        total = np.zeros(256, np.int64)
        for row in _rows(batches):
            byte = (_unpack_grams(row["grams"], row["size"]) & np.uint64(255)).astype(np.int64)
            total += np.bincount(byte, _unpack(row["n"], row["size"], np.int64), 256).astype(np.int64)
        yield {"byte": range(256), "n": total}

    sums = map_texts(lists, ("size", "grams", "n"), count, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n"))
    of_byte = np.zeros(256, np.int64)
    for byte, n in sums.collect():
        of_byte[byte] = n
    return of_byte


def _weigh_grams(lists: DataFrame, tree: ContextTree) -> DataFrame:
    """Merge the blocks' lists of every sector (``sector, size, grams, n``) and
    weigh their branches."""
    shared = lists.sparkSession.sparkContext.broadcast(tree)

    def whole(sector: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> dict:
        grams, n = _merged(*map(np.concatenate, zip(*parts, strict=True)))
        found = [shared.value.weigh(grams[s], n[s]) for s in _branches(grams)]
        sums = {k: [np.concatenate([f[k] for f in found])] for k in found[0]}
        return {"sector": [sector], "size": [len(grams)], "grams": [_pack_grams(grams)], "n": [_pack(n)], **sums}

    def weigh(batches):
        sector, parts, held, least = None, [], 0, 2_000_000
        for row in _rows(batches):
            if parts and row["sector"] != sector:
                yield whole(sector, parts)
                parts, held, least = [], 0, 2_000_000
            sector = row["sector"]
            parts.append((_unpack_grams(row["grams"], row["size"]), _unpack(row["n"], row["size"], np.int64)))
            held += row["size"]
            if held > least:  # copies of a gram in many blocks don't pile up
                parts = [_merged(*map(np.concatenate, zip(*parts, strict=True)))]
                held = len(parts[0][0])
                least = max(least, 2 * held)
        if parts:
            yield whole(sector, parts)

    dealt = lists.repartition("sector").sortWithinPartitions("sector")
    schema = "sector int, size long, grams binary, n binary, node array<long>, low array<long>, high array<long>, total array<double>"
    return stored(map_texts(dealt, ("sector", "size", "grams", "n"), weigh, schema))


def gram_logs(lists: DataFrame) -> DataFrame:
    """``block, sector, logs``: log10 probabilities of the last bytes of the
    grams in every list of ``lists`` (``block, sector, size, grams, n``), under
    the tree of all contexts in them."""
    tree = ContextTree(_byte_counts(lists))
    weighed = _weigh_grams(lists, tree)
    sums = weighed.select(F.inline(F.arrays_zip("node", "low", "high", "total"))).groupBy("node")
    sums = sums.agg(*(F.sum(c).alias(c) for c in ("low", "high", "total"))).toPandas()
    tree.join(*(sums[c].to_numpy() for c in ("node", "low", "high", "total")))
    shared = lists.sparkSession.sparkContext.broadcast(tree)

    def score(batches):
        for row in _rows(batches):
            own = _unpack_grams(row["grams"], row["size"])
            if row["block"] < 0:  # the merged list comes before those of the blocks
                grams, n = own, _unpack(row["n"], row["size"], np.int64)
                logs = np.concatenate([shared.value.log10(grams[s], n[s]) for s in _branches(grams)])
            else:
                yield {"block": [row["block"]], "sector": [row["sector"]], "logs": [_pack_logs(logs[np.searchsorted(grams, own)])]}

    columns = "block", "sector", "size", "grams", "n"
    both = weighed.withColumn("block", F.lit(-1).cast("long")).select(*columns).union(lists.withColumn("n", F.lit(None).cast("binary")).select(*columns))
    dealt = both.repartition("sector").sortWithinPartitions("sector", "block")
    return map_texts(dealt, columns, score, "block long, sector int, logs binary")


def score_blocks(texts: DataFrame, logs: DataFrame) -> DataFrame:
    """``of, score``: log10 probability of every text, given those of its
    block's grams. ``texts`` has each block's texts as one compressed value
    (``block, size, texts``); their rows are numbered from the block's on."""

    def add_up(own: pa.Table, found: pa.Table) -> pa.Table:
        whole = pa.decompress(own["texts"][0].as_py(), own["size"][0].as_py(), "zstd", asbytes=True)
        joined, scores = [t + END for t in whole.split(END)[:-1]], []
        grams, _, at = _by_sector(joined, [False] * len(joined))
        values = np.empty(len(grams))
        for sector, packed in zip(found["sector"].to_pylist(), found["logs"].to_pylist(), strict=True):
            start, end = at[sector], at[sector + 1]
            values[start:end] = _unpack(packed, end - start, np.float32)
        places = Places(grams)
        for chunk in _chunks(joined):
            codes, sizes = gram_codes(chunk)
            total = np.concatenate(([0.0], values[places.find(codes)].cumsum()))
            ends = sizes.cumsum()
            scores.append(total[ends] - total[ends - sizes])
        return pa.table({"of": own["block"][0].as_py() + np.arange(len(joined)), "score": np.concatenate(scores)})

    return texts.groupBy("block").cogroup(logs.groupBy("block")).applyInArrow(add_up, "of long, score double")


def learn_words(training: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, c``: how often each token stands in the training texts."""

    def count(batches):
        for batch in batches:
            found = Counter(w for t in batch[text_col] for w in _tokens(t))
            yield {"word": list(found), "c": list(found.values())}

    return stored(map_texts(training, (text_col,), count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c")))


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text of ``docs`` by models learned from those rows of it for
    which ``learn`` is true.

    Returns ``n_tokens`` (words and the end), ``n_known`` (those the training
    texts hold), ``train_tokens``, ``base_score`` (log10 probability under the
    word model), ``score`` (under the context tree) and ``bits_per_byte``. Case
    of ASCII letters and the kind of white space don't matter. A null or empty
    text is an end alone. Each row is scored, repeated ones too. Without
    training texts every byte is equally likely.
    """
    spark = docs.sparkSession
    words = learn_words(docs.where(learn), text_col)
    n_all, n_distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    top = words.where(F.length("word") <= COMMON_BYTES).orderBy(F.desc("c"), "word").limit(COMMON_WORDS)
    common = spark.sparkContext.broadcast({bytes(w): c for w, c in top.toPandas().itertuples(index=False)})
    of_text = "id", "row", "n_tokens", "n_bytes", "known", "logs", "rare"
    of_list = "sector", "size", "grams", "n", "texts"

    def lists(block: int, texts: list[bytes], learned: list[bool]) -> dict:
        """A row for every sector, and one without a sector for the texts."""
        grams, n, at = _by_sector(texts, learned)
        whole = b"".join(texts)
        held = np.flatnonzero(np.diff(at))
        parts = [slice(at[s], at[s + 1]) for s in held]
        out = {
            "sector": [None, *held.tolist()],
            "size": [len(whole), *np.diff(at)[held].tolist()],
            "grams": [None, *(_pack_grams(grams[p]) for p in parts)],
            "n": [None, *(_pack(n[p]) for p in parts)],
            "texts": [pa.compress(whole, "zstd", asbytes=True), *(None for _ in parts)],
        }
        return {"block": [block] * (len(parts) + 1), **out, **{c: [None] * (len(parts) + 1) for c in of_text}}

    def score(batches):
        block = row = TaskContext.get().partitionId() << 33
        texts, learned, filled = [], [], 0
        for batch in batches:
            out = {c: [] for c in ("block", *of_text)}
            for key, text, learns in zip(batch["id"], batch["text"], batch["learn"], strict=True):
                own = _tokens(text)
                joined = _joined(own)
                if texts and filled + len(joined) > BLOCK_BYTES:
                    yield lists(block, texts, learned)
                    block, texts, learned, filled = row, [], [], 0
                texts.append(joined)
                learned.append(bool(learns))
                filled += len(joined)
                known, logs, rare = 0, 0.0, []
                for word, n in Counter(own).items():
                    if c := common.value.get(word):
                        known += n
                        logs += n * math.log10(c + 1)
                    else:
                        rare.append({"word": word, "n": n})
                for name, value in zip(out, (block, key, row, len(own), len(joined), known, logs, rare), strict=True):
                    out[name].append(value)
                row += 1
            yield {**out, **{c: [None] * len(out["block"]) for c in of_list}}
        if texts:
            yield lists(block, texts, learned)

    schema = (
        f"block long, id {dict(docs.dtypes)[id_col]}, row long, n_tokens long, n_bytes long, known long, logs double, "
        "rare array<struct<word:binary,n:long>>, sector int, size long, grams binary, n binary, texts binary"
    )
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), learn.alias("learn"))
    both = stored(map_texts(given, ("id", "text", "learn"), score, schema))
    scored = both.where(F.col("row").isNotNull()).select(*of_text)
    rare = scored.select(F.col("row").alias("of"), F.inline("rare")).join(words, "word")
    rare = rare.groupBy("of").agg(F.sum("n").alias("more"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("more_logs"))
    # Every token, known or not, is divided by all tokens plus one per distinct one and for the unknown.
    norm = math.log10(n_all + n_distinct + 1)
    logs = gram_logs(both.where(F.col("sector").isNotNull()).select("block", "sector", "size", "grams", "n"))
    scores = stored(score_blocks(both.where(F.col("texts").isNotNull()).select("block", "size", "texts"), logs)).withColumnRenamed("of", "row")
    return scored.join(scores, "row").join(rare, F.col("row") == F.col("of"), "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * norm).alias("base_score"),
        "score",
        (-F.col("score") / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )
