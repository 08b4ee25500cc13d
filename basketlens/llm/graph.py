"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the long-valued edges ``a, b``: nodes
    share a root exactly if they are connected.

    Each round moves every node to the neighbour (or itself) with the smallest
    random rank and contracts the graph accordingly. Ranks make chains shrink
    by a constant factor a round, whatever order the node ids have, and a hub
    of any degree collapses at once. The graph lives in tables; the driver
    only asks whether an edge is left.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct())
    roots = None
    while roots is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        rank = lambda node: F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("id"))
        best = both.groupBy("a").agg(F.min(rank("b")).alias("to"))
        moves = stored(best.select("a", F.least("to", rank("a"))["id"].alias("to")))
        if roots is None:
            roots = moves.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            moved = roots.join(moves.withColumnRenamed("a", "root"), "root", "left")
            roots = stored(moved.select("node", F.coalesce("to", "root").alias("root")))
        half = edges.join(moves, "a").select(F.col("to").alias("x"), "b")
        ends = half.join(moves, half["b"] == moves["a"]).select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b"))
        edges = stored(ends.where("a <> b").distinct())
    return roots
