import os
import zlib

import numpy as np
import pytest

from basketlens.llm.jobs import shuffled_shards
from basketlens.llm.sharding import permuted, row_at, shuffle_into_shards, write_shards


@pytest.mark.parametrize("rows", [1, 2, 3, 8, 9, 1000, 4097])
def test_permutes_the_rows(rows):
    to = permuted(np.arange(rows), rows, seed=3)
    assert sorted(to) == list(range(rows))
    assert (permuted(to, rows, seed=3, back=True) == np.arange(rows)).all()
    assert rows < 100 or (to != permuted(np.arange(rows), rows, seed=4)).mean() > 0.9


def test_shuffles_well():
    to = permuted(np.arange(100_000), 100_000)
    assert abs(np.corrcoef(np.arange(100_000), to)[0, 1]) < 0.02
    assert abs((np.diff(to) > 0).mean() - 0.5) < 0.01


def test_same_shards_whatever_the_partitions(docs, texts, no_docs, tmp_path):
    table = docs.select("doc_id", "name", "text").withColumnRenamed("name", "slot")
    first = shuffle_into_shards(table, ["doc_id"], shards=3, seed=1)
    again = shuffle_into_shards(table.repartition(2), ["doc_id"], shards=3, seed=1)
    places = {r["doc_id"]: (r["shard"], r["slot"]) for r in first.collect()}
    assert places == {r["doc_id"]: (r["shard"], r["slot"]) for r in again.collect()}
    ids = sorted(texts)
    assert all(ids[row_at(shard, slot, len(ids), 3, seed=1)] == doc for doc, (shard, slot) in places.items())
    assert shuffle_into_shards(no_docs, ["doc_id"]).count() == 0
    write_shards(first, str(tmp_path / "shards"))
    written = first.sparkSession.read.parquet(str(tmp_path / "shards"))
    assert {r["doc_id"]: (r["shard"], r["slot"]) for r in written.collect()} == places


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_job(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = shuffled_shards(spark, folder).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    slots = [sorted(r["slot"] for r in found if r["shard"] == s) for s in range(8)]
    assert all(x == list(range(len(x))) for x in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert {(r["law"], r["grown_shard"]) for r in found} == {("rows", None)}
