"""A reproducible shuffle of a table into shards of equal row counts.

Rows are numbered in the order of their id. A Feistel network permutes the
numbers 0 to 2^k - 1; following it until it lands below the number of rows
(cycle walking) permutes exactly the rows. A row's shard and slot follow from
its permuted number, so any of them can be computed without looking at the
table, and :func:`row_at` tells which row stands in a given slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import stored
from basketlens.operators.ordering import global_row_number

ROUNDS = 6


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    """64 well-mixed bits of each number and the key (SplitMix64's finish)."""
    z = half + np.uint64(key)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _feistel(numbers: np.ndarray, bits: int, seed: int, back: bool = False) -> np.ndarray:
    """The network over numbers of ``bits`` bits, or its inverse. Rounds
    change the high and the low part in turn, so the parts may differ in
    length."""
    low_bits = np.uint64(bits // 2)
    low_mask, high_mask = np.uint64((1 << bits // 2) - 1), np.uint64((1 << bits - bits // 2) - 1)
    high, low = numbers >> low_bits, numbers & low_mask
    for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
        key = (seed * ROUNDS + i + 1) * 0x9E3779B97F4A7C15 % 2**64
        if i % 2:
            low = low ^ (_mixed(high, key) & low_mask)
        else:
            high = high ^ (_mixed(low, key) & high_mask)
    return high << low_bits | low


def permuted(numbers: np.ndarray, rows: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """Where the shuffle of ``rows`` rows puts each row number (from 0), or
    with ``back`` which row number stands at each place."""
    bits = max(2, (rows - 1).bit_length())
    out = _feistel(np.asarray(numbers).astype(np.uint64), bits, seed, back)
    while len(walking := np.flatnonzero(out >= rows)):  # under half of the numbers at each step, on average
        out[walking] = _feistel(out[walking], bits, seed, back)
    return out.astype(np.int64)


def row_at(shard: int, slot: int, rows: int, shards: int = 8, seed: int = 0) -> int:
    """Number of the row (from 0, in order of ids) that stands in a slot."""
    return int(permuted(np.array([slot * shards + shard]), rows, seed, back=True)[0])


def shuffle_into_shards(table: DataFrame, order_by: list[str], shards: int = 8, seed: int = 0) -> DataFrame:
    """``table`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0,
    without gaps); columns of these names are replaced.

    Shards differ by one row at most. The result depends on the rows, the
    seed and the number of shards, never on how the table is partitioned, if
    ``order_by`` orders the rows fully; rows equal in these columns may change
    places. Nulls come first. The table is sorted once, so pass the columns
    that are wanted and join or write the rest later.
    """
    placed = table.drop("shard", "slot")
    numbered = stored(global_row_number(placed, [F.col(f"`{c}`") for c in order_by], out="place"))
    rows = numbered.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy() - 1, rows, seed))

    shuffled = numbered.withColumn("place", place("place"))
    return shuffled.select(
        *(F.col(f"`{c}`") for c in placed.columns),
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / F.lit(shards)).cast("long").alias("slot"),
    )


def write_shards(placed: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Write a table with ``shard`` and ``slot`` as one folder a shard, its
    files in order of slots. Fails if the folder exists."""
    part = F.floor(F.col("slot") / rows_per_file)
    ordered = placed.repartitionByRange("shard", part).sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)
