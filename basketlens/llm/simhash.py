"""Near-duplicate documents by SimHash and covering hash tables.

Each text gets a 64-bit fingerprint: bit ``i`` is set if it is set in more
than half of the hashes of the text's word shingles. Texts are linked if their
fingerprints differ in at most ``RADIUS`` bits.

Links are found with a covering family of bit masks: every bit position is
given one of the seven non-zero vectors of three bits, and mask ``v`` keeps
the positions whose vector has an odd overlap with ``v``. Two differing
positions span at most two dimensions, so some ``v`` is orthogonal to both and
its mask hides both differences: any linked pair agrees on at least one of the
seven masked fingerprints. No link is missed, unlike with random tables.

Fingerprints that meet in a table are then checked exactly without pairing
them up: two fingerprints are within two bits of each other exactly if they
share a value that lies within one bit of both. Each one names its 65 such
values, and everything that names the same value is linked to the smallest.
A bucket of any size costs a fixed number of rows per fingerprint.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import map_texts, spaced_words, stored
from basketlens.llm.graph import connected_components

#: Largest number of differing bits the covering masks are built for.
RADIUS = 2
_SEED = 42


def covering_masks() -> list[int]:
    """The seven 64-bit masks, as signed longs."""
    masks = []
    for v in range(1, 8):
        mask = sum(1 << i for i in range(64) if ((i % 7 + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text (ASCII case ignored), as a signed long."""
    words = spaced_words(text.lower() if text else None)
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = lengths.cumsum()
    starts = ends - lengths
    ends = ends[min(shingle, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_digest
    votes, n = np.zeros(64, np.int64), len(ends)
    for i in range(0, n, 65_536):
        spans = zip(starts[i : i + 65_536].tolist(), ends[i : i + 65_536].tolist(), strict=False)
        hashes = np.frombuffer(b"".join([digest(joined[a:b], _SEED) for a, b in spans]), np.uint8)
        votes += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every document."""

    def hashed(batches):
        for batch in batches:
            yield {id_col: batch[id_col], "fingerprint": [fingerprint(t, shingle) for t in batch[text_col]]}

    return map_texts(docs, (id_col, text_col), hashed, f"{id_col} {dict(docs.dtypes)[id_col]}, fingerprint long")


def fingerprint_links(values: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fingerprint`` values
    within ``RADIUS`` bits of each other, directly or through others."""
    fp = F.col("fingerprint")
    masked = F.array(*(F.struct(F.lit(t).alias("t"), fp.bitwiseAND(F.lit(m)).alias("kept")) for t, m in enumerate(covering_masks())))
    met = values.select("fingerprint", F.explode(masked).alias("key")).groupBy("key")
    # A bucket is met by another fingerprint exactly if its smallest and largest differ.
    met = stored(met.agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high").select("key"))
    near = values.select("fingerprint", F.explode(masked).alias("key")).join(met, "key", "left_semi").select("fingerprint").distinct()
    bits = [0, *((1 << i) if i < 63 else -(1 << 63) for i in range(64))]
    middle = F.explode(F.transform(F.array(*map(F.lit, bits)), lambda b: fp.bitwiseXOR(b)))
    named = near.select("fingerprint", middle.alias("middle"))
    # At most 65 fingerprints share a middle; each is linked with the smallest.
    least = named.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("z")).where("a <> z")
    return named.join(least.select("middle", "a"), "middle").where("a <> fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint``
    (16 hex digits) and ``component_id``, the smallest ``doc_id`` that links
    lead to, itself included.

    Texts that are null, empty or white space have fingerprint zero and are
    linked like any other; texts with fewer words than a shingle are hashed
    whole. Repeated rows share their group. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col))
    values = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    roots = connected_components(fingerprint_links(values))
    linked = values.join(roots, values["fingerprint"] == roots["node"])
    component = stored(linked.groupBy("root").agg(F.min("first_id").alias("component_id")))
    linked = linked.select("fingerprint", "root").join(component, "root").select("fingerprint", "component_id")
    group = stored(values.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(group, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
