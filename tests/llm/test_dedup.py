"""Deduplication operators against brute-force versions of their rules."""

import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from basketlens.llm.exact_dedup import exact_groups
from basketlens.llm.graph import connected_components
from basketlens.llm.line_dedup import drop_repeated_lines
from basketlens.llm.passage_dedup import remove_repeated_passages
from basketlens.llm.simhash import covering_masks, near_duplicates


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_exact_groups_with_texts_of_many_blocks(docs, texts, no_docs):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    want = {i: (max(groups[t or ""]), len(groups[t or ""])) for i, t in texts.items()}
    assert by_id(exact_groups(docs), "keep_id", "group_size") == want
    assert by_id(exact_groups(docs, block_bytes=50_000), "keep_id", "group_size") == want
    assert exact_groups(no_docs).count() == 0


def test_exact_groups_by_tiny_blocks_and_repeated_rows(spark):
    rows = [(1, "abcdefgh"), (2, "abcdefgh"), (3, "abcdefg"), (4, "abcdxfgh"), (5, None), (6, ""), (7, "abc"), (7, "abc"), (None, "abc")]
    found = exact_groups(spark.createDataFrame(rows, "doc_id long, text string"), block_bytes=3).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in found) == [
        (0, 7, 3, False), (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True),
        (5, 6, 2, False), (6, 6, 2, True), (7, 7, 3, True), (7, 7, 3, True),
    ]


def test_covering_masks_hide_any_two_bits():
    masks = covering_masks()
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(a, 64))


def test_near_duplicates(docs, texts, no_docs):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items() if i not in (60, 61)}
    group = {i: i for i in prints}
    for _ in prints:  # labels spread over chains
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    want = {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    found = by_id(near_duplicates(docs), "fingerprint", "component_id")
    assert {i: found[i] for i in want} == want
    assert found[60] == found[61]
    assert near_duplicates(no_docs).count() == 0


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1200)] + [(5, 5)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({roots[i] for i in range(100, 161)}) == len({roots[i] for i in (7, *range(1000, 1200))}) == 1
    assert len(set(roots.values())) == 2 and 5 not in roots


def test_repeated_lines(docs, texts, no_docs):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    held = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            held[key(line)].add(i)
    want = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(held[key(x)]) < 5 or max(held[key(x)]) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept), "x")
    found = drop_repeated_lines(docs)
    assert by_id(found, "text", "n_lines", "n_dropped", "name") == want
    assert sum(w[2] for w in want.values()) == 5
    # A filter that is far too small suspects every line and changes nothing.
    assert by_id(drop_repeated_lines(docs, most_filter_bits=1), "text", "n_lines", "n_dropped", "name") == want
    assert drop_repeated_lines(no_docs).count() == 0


def test_repeated_passages(docs, texts, no_docs):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    want = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(50)}
        want[i] = (" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    found = by_id(remove_repeated_passages(docs.withColumn("of", F.lit(1))), "text", "n_words", "n_removed")
    assert found == want
    assert want[47][2] == 70 and want[61][2] == len(words[61])
    assert remove_repeated_passages(no_docs).count() == 0


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_repeated_lines_of_odd_tables(spark, id_type):
    line = "A line of more than forty characters that documents share"
    rows = [(i, f"own {i}\n  {line}\n{line.upper()}", i) for i in range(8)] + [(8, None, 0), (9, "", 0), (9, line, 1), (None, line, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines long").withColumn("doc_id", F.col("doc_id").cast(id_type))
    for clash in ("of", "key", "keeper"):
        found = drop_repeated_lines(docs.withColumn(clash, F.col("n_lines"))).collect()
        assert len(found) == len(rows) and all(r[clash] is not None for r in found)
        assert sum(line in r["text"] for r in found) == 2  # the last document's and the one without an id
        assert sorted((r["n_lines"], r["n_dropped"]) for r in found) == [(1, 0)] * 4 + [(3, 2)] * 8


def test_many_different_repeated_lines(spark):
    lines = spark.range(30_000).selectExpr("id % 6 AS doc_id", "concat('line number ', id div 6, ' ', repeat('x', 40)) AS line")
    docs = lines.groupBy("doc_id").agg(F.array_join(F.sort_array(F.collect_list("line")), "\n").alias("text"))
    found = {r["doc_id"]: (r["n_lines"], r["n_dropped"]) for r in drop_repeated_lines(docs).collect()}
    assert found == {i: (5000, 5000 if i < 5 else 0) for i in range(6)}
