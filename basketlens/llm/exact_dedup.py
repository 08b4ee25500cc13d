"""Groups of identical texts by naming their blocks.

Texts are cut into blocks of fixed size. Sorting equal blocks next to each
other gives each distinct block an integer name; pairs of neighbouring names
are then sorted and named in the same way, which halves the number of blocks,
until one name is left per text. Names stand for contents, not for hashes of
them: two texts end with the same name exactly if all of their bytes agree.

To sort in parallel, blocks are dealt out by a hash and named within it, so a
name is the hash and the block's place in sorted order among those that share
it. Blocks that make up a large part of all rows are dealt over many tasks and
their names brought together afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import stored

#: Bytes in a block.
BLOCK_BYTES = 1 << 16
#: A block is spread over ``SPREAD`` tasks if it is this part of all rows.
HOT_PART, SPREAD = 1000, 64


def name_by_sorting(rows: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Replace the column ``key`` by ``name``: equal keys get equal names,
    different keys different ones. The result is stored."""
    hashed = rows.withColumn("h", F.xxhash64(key))
    counts = stored(hashed.groupBy("h").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    often = counts.where((F.col("count") > 1) & (F.col("count") * HOT_PART >= total)).select("h").collect()  # at most HOT_PART rows
    hot = F.col("h").isin([r["h"] for r in often]) if often else F.lit(False)
    dealt = hashed.withColumn("deal", F.when(hot, F.pmod(F.xxhash64(spread_by), F.lit(SPREAD))).otherwise(0))
    within = Window.partitionBy("h", "deal").orderBy(key)
    placed = dealt.withColumn("place", F.dense_rank().over(within))
    others = [c for c in rows.columns if c != key]
    if not often:
        return stored(placed.select(*others, F.struct("h", "place").alias("name")))
    # One copy of each hot block and deal is kept to bring its names together.
    first = hot & (F.lag("place", 1, 0).over(within) != F.col("place"))
    placed = placed.withColumn("sample", F.when(first, F.col(key)))
    placed = stored(placed.drop(key))
    samples = placed.where("sample IS NOT NULL").select("h", "deal", "place", "sample")
    common = samples.withColumn("shared", F.dense_rank().over(Window.partitionBy("h").orderBy("sample"))).drop("sample")
    named = placed.drop("sample").join(stored(common), ["h", "deal", "place"], "left")
    name = F.struct("h", F.coalesce("shared", "place").alias("place")).alias("name")
    return stored(named.select(*others, name))


def exact_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts of every document: ``keep_id`` (the largest
    id in it, which stays), ``group_size``, ``kept`` and ``text_sha256``.

    A null text equals an empty one. Every row of ``docs`` gives a row, also
    repeated ones, and each counts in ``group_size``; of rows that repeat the
    kept id all are marked as kept. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    whole = docs.select(F.col(id_col).alias("id"), text.alias("bytes"))
    n_blocks = F.greatest(F.lit(1), F.ceil(F.length("bytes") / block_bytes)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), n_blocks - 1), lambda i: F.substring("bytes", i * block_bytes + 1, F.lit(block_bytes)))
    blocks = whole.select("id", F.sha2("bytes", 256).alias("sha"), n_blocks.alias("n"), F.posexplode(cut).alias("at", "block"))
    named = name_by_sorting(blocks, "block", "id")

    texts = named.where("at = 0").drop("at")
    rest, of_long = named.where("n > 1").select("id", "sha", "n", "at", "name"), None
    left = rest.agg(F.max("n")).first()[0] or 1
    while left > 1:
        half = F.floor(F.col("at") / 2).cast("int")
        side = lambda odd: F.min(F.when(F.col("at") % 2 == odd, F.col("name")))
        # Rows that repeat a document name the same blocks, so any of them will do.
        pairs = rest.groupBy("id", "sha", "n", half.alias("half")).agg(F.struct(side(0).alias("a"), side(1).alias("b")).alias("pair"))
        rest = name_by_sorting(pairs.withColumnRenamed("half", "at"), "pair", "id")
        left = (left + 1) // 2
        of_long = rest
    if of_long is not None:
        long_names = of_long.select(F.col("id").alias("id_"), F.col("sha").alias("sha_"), F.col("name").alias("last"))
        same = F.col("id").eqNullSafe(F.col("id_")) & (F.col("sha") == F.col("sha_"))
        texts = texts.join(long_names, same, "left").withColumn("name", F.coalesce("last", "name"))
    texts = texts.select("id", "sha", F.struct("n", "name").alias("identity"))
    groups = stored(texts.groupBy("identity").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    return texts.join(groups, "identity").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
