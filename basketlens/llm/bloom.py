"""Bloom filters built from a whole table and sent to all tasks.

A filter consists of blocks. A task sends, per block, the bits that its rows
set, as 16-bit places; what travels follows the number of rows, not the size
of the filter. Blocks are put together on the executors, and the finished
filter has a size that its caller bounds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

#: Bits in a block.
BLOCK = 1 << 16
#: Columns of what tasks send.
PARTS = "block long, once binary, twice binary"


def blocks_for(bits: int, most_bits: int) -> int:
    """Blocks of a filter of at least ``bits`` bits, bounded by ``most_bits``."""
    blocks = 1
    while blocks * BLOCK < min(bits, most_bits):
        blocks *= 2
    return blocks


def bit_places(digests: np.ndarray, blocks: int) -> np.ndarray:
    """The bits that some digests set. Each 64-bit number names one."""
    return np.unique(digests % np.uint64(blocks * BLOCK))


def filter_parts(once: np.ndarray, twice: np.ndarray) -> dict[str, list]:
    """Rows to send for sorted bit places set by one key and by several."""
    number = (once // np.uint64(BLOCK)).astype(np.int64)
    starts = np.flatnonzero(np.diff(number, prepend=-1))
    block = number[starts]
    cut = lambda places, at: np.searchsorted(places, at.astype(np.uint64) * np.uint64(BLOCK))
    packed = lambda places, at: [
        (places[a:b] % np.uint64(BLOCK)).astype(np.uint16).tobytes() for a, b in zip(cut(places, at), cut(places, at + 1), strict=True)
    ]
    return {"block": block, "once": packed(once, block), "twice": packed(twice, block)}


class BloomFilter:
    """Tells for 128-bit digests (rows of two 64-bit numbers) whether they
    may have been put in."""

    def __init__(self, blocks: int) -> None:
        self.bits = np.zeros((blocks, BLOCK // 8), np.uint8)

    def holds(self, digests: np.ndarray) -> np.ndarray:
        at = digests % np.uint64(self.bits.size * 8)
        found = self.bits.reshape(-1)[at // np.uint64(8)] >> (np.uint64(7) - at % np.uint64(8)).astype(np.uint8)
        return (found & 1).all(axis=1)


def collect_filter(parts: DataFrame, blocks: int, least_seen: int = 1) -> BloomFilter:
    """The filter of bits that were set at least ``least_seen`` (1 or 2) times."""

    def combine(rows):
        seen = np.bincount(np.frombuffer(b"".join(rows["once"]), np.uint16), minlength=BLOCK)
        seen += np.bincount(np.frombuffer(b"".join(rows["twice"]), np.uint16), minlength=BLOCK)
        return rows.iloc[:1].assign(once=np.packbits(seen >= least_seen).tobytes(), twice=b"")

    out = BloomFilter(blocks)
    for row in parts.groupBy("block").applyInPandas(combine, PARTS).toLocalIterator():  # as large as the filter
        out.bits[row["block"]] = np.frombuffer(row["once"], np.uint8)
    return out
