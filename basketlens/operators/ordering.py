"""Exact global positions and running totals over a total order.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves
every row into a single task. The helpers here keep the work distributed:

1. ``orderBy`` range-partitions and sorts the rows (Spark samples the keys,
   so a hot metric value is split across tasks as long as the order key is
   unique, which the callers ensure with ``customer_id``).
2. ``monotonically_increasing_id`` records, in the same stage, each row's
   partition and position inside its sorted partition.
3. A reliable checkpoint fixes that layout, so the per-partition counts
   taken next describe exactly the rows read afterwards.
4. Per-partition totals (one row per partition, a bounded table) are
   prefix-summed and broadcast back as offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import reliable_checkpoint, written

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def _layout(df: DataFrame, order_cols: Sequence[str | Column]) -> DataFrame:
    ordered = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(ordered)
    return ordered.withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _POS_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit(_POS_MASK)),
        }
    )


def _offsets(per_part: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Exclusive prefix sums over partitions (a table with one row per
    partition of the sorted data, so its size is bounded by the partition
    count, never by the data)."""
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(
        "_part", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_off_{c}") for c in value_cols]
    )


def join_per_group(rows: DataFrame, groups: DataFrame, on: Sequence[str], how: str = "inner", most_groups: int = 100_000) -> DataFrame:
    """Join ``groups``, a table of one row per group, to every row.

    The groups are counted first. Up to ``most_groups`` of them are sent to all
    tasks, so that rows of a frequent group are never hashed into one task;
    more go through a shuffled join, whose skewed partitions adaptive execution
    splits.
    """
    groups = written(groups)
    return rows.join(F.broadcast(groups) if groups.count() <= most_groups else groups, list(on), how)


def global_row_number(df: DataFrame, order_cols: Sequence[str | Column], out: str = "row_number") -> DataFrame:
    """Add ``out`` = 1-based position of each row in the total order given by
    ``order_cols`` (which must not tie, or ties are split arbitrarily)."""
    laid = _layout(df, order_cols)
    counts = laid.groupBy("_part").agg(F.count(F.lit(1)).alias("n"))
    offsets = _offsets(counts, ["n"])
    return (
        laid.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_off_n") + F.col("_pos") + 1).cast("bigint"))
        .drop("_mid", "_part", "_pos", "_off_n")
    )


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    prefix: str = "cum_",
) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` along ``order_cols``,
    restarting for each combination of ``group_cols``.

    Groups need not be small or balanced: rows are ordered by
    ``(group_cols, order_cols)`` across all tasks, and each group's start
    is subtracted afterwards.
    """
    laid = _layout(df, [*group_cols, *order_cols])
    local_w = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = laid.withColumns({f"_loc_{c}": F.sum(c).over(local_w) for c in value_cols})
    totals = laid.groupBy("_part").agg(*[F.sum(c).alias(c) for c in value_cols])
    offsets = _offsets(totals, value_cols)
    glob = local.join(F.broadcast(offsets), "_part").withColumns(
        {f"_g_{c}": F.col(f"_loc_{c}") + F.col(f"_off_{c}") for c in value_cols}
    )
    if group_cols:
        starts = glob.groupBy(*group_cols).agg(
            *[F.min_by(F.col(f"_g_{c}") - F.col(c), F.col("_mid")).alias(f"_start_{c}") for c in value_cols]
        )
        glob = join_per_group(glob, starts, group_cols, "left").withColumns(
            {f"{prefix}{c}": F.col(f"_g_{c}") - F.col(f"_start_{c}") for c in value_cols}
        )
    else:
        glob = glob.withColumns({f"{prefix}{c}": F.col(f"_g_{c}") for c in value_cols})
    drop = ["_mid", "_part", "_pos"]
    for c in value_cols:
        drop += [f"_loc_{c}", f"_off_{c}", f"_g_{c}", f"_start_{c}"]
    return glob.drop(*drop)
