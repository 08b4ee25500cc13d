"""Token alignment against a plain merge of byte ranges."""

import json
import os
import tracemalloc
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm.alignment import BLOCK_BYTES, LANE, align_tokenizers, aligned_block, tokenizer_pair
from basketlens.llm.jobs import tokenizer_alignment, tokenizer_file
from basketlens.session import LONG_ROWS, written

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def byte_ranges(tokens):
    """``id, start, end`` of each (id, bytes)."""
    end = 0
    for number, raw in tokens:
        yield number, end, (end := end + len(raw))


def plain_alignment(rows):
    """The expected row of every document, from all overlapping ranges."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [i for i in range(256) if i not in visible]
    byte = {chr(i): i for i in visible} | {chr(256 + k): i for k, i in enumerate(hidden)}
    found, counts = {}, Counter()
    for doc, text in rows:
        ta = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        tb = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text or "") for p in [b.id_to_piece(i)]]
        if not text or not " ".join(["", text]).encode() == b"".join(x for _, x in ta) == b"".join(x for _, x in tb):
            ta, tb = [], []
        ra, rb = list(byte_ranges(ta)), list(byte_ranges(tb))
        ends = sorted({e for *_, e in ra} & {e for *_, e in rb})
        links, groups = [], []
        for start, end in zip([0, *ends], ends, strict=False):
            in_a, in_b = ([t for t in r if start <= t[1] < end] for r in (ra, rb))
            links += [(x, y) for x, s, e in in_a for y, p, q in in_b if s < q and p < e]
            groups.append(",".join(str(t[0]) for t in in_a) + "|" + ",".join(str(t[0]) for t in in_b))
        counts.update(links)
        found[doc] = (len(ra), len(rb), len(ends), links, ";".join(groups))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return {
        doc: (n_a, n_b, n, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for doc, (n_a, n_b, n, links, groups) in found.items()
    }


def test_equals_a_plain_merge(spark, docs, texts):
    short = {i: t for i, t in texts.items() if i not in (60, 61)} | {70: "▁ kept as it is", 71: "x" * 40 + " " * 40 + "\t\n\0é"}
    short[72] = " ".join(f"word{i}, {i * i}" for i in range(LANE))  # more tokens than a lane holds
    table = spark.createDataFrame([(i, t, "x") for i, t in short.items()], "doc_id long, text string, block string").repartition(3)
    found = {r["doc_id"]: tuple(r)[1:] for r in align_tokenizers(table, *FILES).collect()}
    assert found == plain_alignment(short.items())
    assert found[1] == found[2] == found[70] == (0, 0, 0, 0, 0, 0, "")


def test_long_and_repeated_texts(docs, no_docs):
    found = {r["doc_id"]: r for r in align_tokenizers(docs.union(docs.where("doc_id = 60")), *FILES).collect()}
    assert tuple(found[60])[1:] == tuple(found[61])[1:] and found[60]["n_a"] > 100 * LANE
    assert align_tokenizers(no_docs, *FILES).count() == 0


def test_a_block_takes_little_memory():
    text = " ".join(f"word{i}, {i * i}" for i in range(1000)).encode()
    texts, pair = pa.array([text] * (BLOCK_BYTES // len(text))), tokenizer_pair(*FILES)
    tracemalloc.start()
    block = aligned_block(pair, texts, digests=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(block["groups"])) == 1 and block["totals"].sum() == block["n_links"].sum()
    assert peak < 20 * BLOCK_BYTES


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_job(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    if size == "odd":
        rows = rows.where("length(text) < 3000 or text is null")
        expected = plain_alignment(rows.collect())
        found = {r["doc_id"]: r for r in tokenizer_alignment(spark, folder).collect()}
        assert all(found[i]["groups_sha256"] == (sha256(x[-1].encode()).hexdigest() if x[-1] else "") for i, x in expected.items())
    else:
        expected = plain_alignment(rows.collect())
        found = {r["doc_id"]: tuple(r)[1:] for r in tokenizer_alignment(spark, folder).collect()}
        assert found == {i: (*x[:-1], sha256(x[-1].encode()).hexdigest() if x[-1] else "") for i, x in expected.items()}


def test_rejects_a_vocabulary_out_of_order(spark, docs, tmp_path):
    with open(FILES[0], encoding="utf-8") as file:
        saved = json.load(file)
    saved["model"]["merges"].reverse()
    (tmp_path / "t.json").write_text(json.dumps(saved))
    with pytest.raises(Exception, match="order of token ids"):
        align_tokenizers(docs, str(tmp_path / "t.json"), FILES[1])


def test_tables_of_long_rows_are_cut_into_small_parts(spark):
    # Sixty rows of 2 MB by one task: neither writer nor reader may hold them all.
    rows = spark.range(0, 60, 1, 1).select("id", F.transform(F.sequence(F.lit(1), F.lit(500_000)), lambda x: F.hash(x, "id")).alias("places"))
    (file,) = written(rows, **LONG_ROWS).inputFiles()
    parts = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert max(parts.row_group(i).total_byte_size for i in range(parts.num_row_groups)) < 24e6
