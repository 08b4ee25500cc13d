"""Lines that many documents repeat.

Most lines occur once, and a pair of Bloom filters keeps those from being
shuffled: one filter holds the hashes seen once, the other those seen again.
Tasks filter their own lines, the filters are combined block by block (a bit
that two tasks set has been seen twice), and only lines that the second filter
suspects are counted exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.bloom import PARTS, BloomFilter, bit_places, blocks_for, collect_filter, filter_parts
from basketlens.llm.common import map_texts, stored

_BLANK = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes:
    """What a line is compared by: no white space at the ends, no ASCII case."""
    return line.strip(_BLANK).lower()


def long_keys(text: bytes | None, least: int) -> list[bytes]:
    """128-bit digests of the keys with at least ``least`` characters; None
    for the shorter ones. One entry per line."""
    keys = map(line_key, (text or b"").split(b"\n"))
    return [xxhash.xxh3_128_digest(k) if len(k) >= least and len(k.decode()) >= least else None for k in keys]


def seen_twice(docs: DataFrame, blocks: int, least: int, text_col: str = "text") -> BloomFilter:
    """The filter of keys seen at least twice."""

    def parts(batches):
        once, twice = np.empty(0, np.uint64), np.empty(0, np.uint64)
        for batch in batches:
            found = b"".join(k for t in batch[text_col] for k in long_keys(t, least) if k)
            keys, counts = np.unique(np.frombuffer(found, "V16"), return_counts=True)
            new = bit_places(keys.view(np.uint64), blocks)
            again = bit_places(keys[counts > 1].view(np.uint64), blocks)
            twice = np.unique(np.concatenate([twice, again, np.intersect1d(once, new, assume_unique=True)]))
            once = np.union1d(once, new)
        yield filter_parts(once, twice)

    return collect_filter(map_texts(docs, (text_col,), parts, PARTS), blocks, least_seen=2)


def key_filter(repeated: DataFrame, most_filter_bits: int) -> BloomFilter:
    """The filter of the keys in ``repeated``."""
    blocks = blocks_for(16 * repeated.count(), most_filter_bits)

    def parts(batches):
        places = np.empty(0, np.uint64)
        for batch in batches:
            places = np.union1d(places, bit_places(np.frombuffer(b"".join(batch["key"]), np.uint64), blocks))
        yield filter_parts(places, places[:0])

    return collect_filter(map_texts(repeated, ("key",), parts, PARTS), blocks)


def drop_repeated_lines(
    docs: DataFrame,
    least_chars: int = 40,
    least_docs: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_filter_bits: int = 1 << 31,
) -> DataFrame:
    """Remove lines of ``least_chars`` or more characters that ``least_docs``
    or more documents hold, except in the document with the largest id.

    Returns the columns of ``docs`` with the lines gone from the text, plus
    ``n_lines`` (before) and ``n_dropped``, which replace columns of these
    names. A null or empty text is one empty line and comes back empty. Ids
    name documents: rows that repeat one count as one document.

    Documents without any repeated line stay where they are; the others are
    joined to the keys they lose. ``most_filter_bits`` bounds each broadcast
    filter: a fuller filter suspects more lines and documents, which costs
    shuffled rows but never changes the result.
    """
    spark = docs.sparkSession
    blocks = blocks_for(64 * docs.count(), most_filter_bits)
    shared = spark.sparkContext.broadcast(seen_twice(docs, blocks, least_chars, text_col))

    def suspects(batches):
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch[id_col], batch[text_col], strict=True):
                own = {k for k in long_keys(text, least_chars) if k}
                ids += [doc] * len(own)
                keys += own
            kept = np.flatnonzero(shared.value.holds(np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2))).tolist()
            yield {id_col: [ids[i] for i in kept], "key": [keys[i] for i in kept]}

    kind = dict(docs.dtypes)[id_col]
    found = stored(map_texts(docs, (id_col, text_col), suspects, f"{id_col} {kind}, key binary"))
    repeated = found.groupBy("key").agg(F.count_distinct(id_col).alias("n"), F.max(id_col).alias("keeper"))
    repeated = stored(repeated.where(F.col("n") >= least_docs).select("key", "keeper"))
    of = "id of the document"  # no column of a table has this name
    dropped = found.join(repeated, "key").where(F.col(id_col) != F.col("keeper")).select(F.col(id_col).alias(of), "key")
    dropped = dropped.groupBy(of).agg(F.collect_set("key").alias("keys to drop"))
    often = spark.sparkContext.broadcast(key_filter(repeated, most_filter_bits))

    old = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    fields = ", ".join(f"`{c}` {t}" for c, t in docs.select(*(F.col(f"`{c}`") for c in old)).dtypes)

    def sift(touched: bool):
        """Only documents that may hold a repeated line, or only the others."""

        def chosen(batches):
            for batch in batches:
                keys = [[k for k in long_keys(t, least_chars) if k] for t in batch[text_col].to_pylist()]
                held = often.value.holds(np.frombuffer(b"".join(k for own in keys for k in own), np.uint64).reshape(-1, 2))
                of_doc = np.repeat(np.arange(len(keys)), [len(own) for own in keys])
                rows = np.flatnonzero((np.bincount(of_doc[held], minlength=len(keys)) > 0) == touched)
                yield {c: batch[c].take(pa.array(rows)) for c in old}

        return map_texts(docs, old, chosen, fields, lists=False)

    def rewrite(batches):
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, gone in zip(batch[text_col].to_pylist(), batch["keys to drop"].to_pylist(), strict=True):
                lines = (text or b"").split(b"\n")
                n_lines.append(len(lines))
                if gone:
                    gone = set(gone)
                    lines = [x for x, k in zip(lines, long_keys(text, least_chars), strict=True) if k not in gone]
                n_dropped.append(n_lines[-1] - len(lines))
                texts.append(b"\n".join(lines))
            yield {**{c: batch[c] for c in old}, text_col: texts, "n_lines": n_lines, "n_dropped": n_dropped}

    touched = sift(True)
    joined = touched.join(dropped.hint("merge"), F.col(f"`{id_col}`") == F.col(f"`{of}`"), "left").drop(of)
    changed = map_texts(joined, joined.columns, rewrite, f"{fields}, n_lines long, n_dropped long", lists=False)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")
    same = sift(False).withColumns({text_col: text, "n_lines": lines, "n_dropped": F.lit(0).cast("long")})
    return changed.unionByName(same)
