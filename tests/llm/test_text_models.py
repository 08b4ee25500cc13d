"""Tokenizers, language models, scans and the pipeline on small corpora."""

import base64
import math
import os
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from basketlens.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts
from basketlens.llm.common import plain_words, table
from basketlens.llm.context_tree import DEPTH, ContextTree, gram_codes
from basketlens.llm.decontaminate import find_benchmark_items
from basketlens.llm.language_id import identify_languages, learn_languages
from basketlens.llm.license_passages import PassageScanner, license_texts
from basketlens.llm.licenses import NOTICES, PHRASES, LicenseScanner, scan_licenses
from basketlens.llm.lm_scoring import score_texts
from basketlens.llm.suffix_automaton import SuffixAutomaton
from basketlens.llm.token_counts import token_counts

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR isn't set")


def rows(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


@needs_tokenizers
def test_token_counts_equal_the_library(docs, texts, no_docs):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    count = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in texts.items()}
    want = {i: (len((t or "").encode()), count[i], count[i] > 2048) for i, t in texts.items()}
    assert rows(token_counts(docs, path), "n_bytes", "n_tokens", "over_limit") == want
    assert token_counts(no_docs, path).count() == 0
    with pytest.raises(Exception, match="white space"):
        token_counts(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json")).collect()


@needs_tokenizers
def test_byte_bpe_equals_the_library_and_decodes(spark, texts, no_docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = {**texts, 70: "x" * 5000 + "\x00\x7f", 71: "aaaaaaaaaaaabbbbbbbbbbb  \n\n  1234567", 72: "<|endoftext|> 🙂🙃"}
    docs = spark.createDataFrame(list(odd.items()), "doc_id long, text string")
    found = rows(decode_ids(encode_texts(docs, path), path), "ids", "decoded")
    for i, t in odd.items():
        assert (found[i][0], bytes(found[i][1])) == (library.encode_ordinary(t or ""), (t or "").encode()), i
    assert encode_texts(no_docs, path).count() == 0


def test_language_of_mixed_short_and_foreign_texts(spark):
    words = {"aa": "bala kala mala tala", "bb": "nerig werig serig derig", "cc": "fuso muso luso puso"}
    training = [(f"{t} " * 20, lang) for lang, t in words.items()] + [(None, "aa"), ("zzz", None)]
    model = learn_languages(spark.createDataFrame(training, "text string, lang string"))
    assert model[0] == ["aa", "bb", "cc"]
    texts = {1: "mala bala", 2: "serig", 3: None, 4: "12 ..", 5: "fuso luso " * 40 + "kala tala " * 20, 6: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = rows(identify_languages(docs, model), "lang_pred", "languages", "score")
    assert {i: f[0] for i, f in found.items()} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "cc", 6: "und"}
    assert found[5][1] == ["cc", "aa"] and 0.55 < found[5][2] < 0.8
    long_text = spark.createDataFrame([(1, "fuso luso " * 5000 + "kala tala " * 60)], "doc_id long, text string")
    assert rows(identify_languages(long_text, model), "languages")[1][0] == ["cc", "aa"]  # a share of 1.2% counts too
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {f[0] for f in rows(identify_languages(docs, nothing), "lang_pred").values()} == {"und"}


def test_held_out_languages(spark, data_dir):
    docs = table(spark, os.path.join(data_dir, "sf0.001"), "documents")
    found = identify_languages(docs.where("doc_id % 4 = 0"), learn_languages(docs.where("doc_id % 4 <> 0")))
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95


def test_automaton_gives_longest_matches():
    sequences = [[1, 2, 3, 1, 2, 4], [2, 3, 3], [3, 1, 2, 3, 1]]
    stream = [5, 1, 2, 3, 3, 1, 2, 4, 4, 2, 3, 1, 2, 3]
    held = {tuple(s[a:b]) for s in sequences for a in range(len(s)) for b in range(a + 1, len(s) + 1)}
    want = [max([n for n in range(i + 2) if tuple(stream[i + 1 - n : i + 1]) in held], default=0) for i in range(len(stream))]
    assert [n for _, n in SuffixAutomaton(sequences).matching_statistics(stream)] == want


def test_license_phrases_and_edited_notices(spark, docs):
    notice = next(iter(NOTICES)).split()
    edited = " ".join([*notice[:12], "really", *notice[13:]])
    texts = {
        1: "Under the MIT License; under the MIT license.",
        2: f"Note. {edited} end",
        3: " ".join(notice[:8]),
        4: None,
        5: "CC BY-NC and (apache license, version 2.0)",
    }
    found = rows(scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")), "phrases", "spans", "cover")
    assert [tuple(p) for p in found[1][0]] == [(0, "mit"), (4, "mit")]
    assert [tuple(s) for s in found[2][1]] == [(1, 1 + len(notice), "mit")] and 0.9 < found[2][2] < 1
    assert found[3] == ([], [], 0.0) == found[4]
    assert [tuple(p) for p in found[5][0]] == [(0, "cc-by-nc"), (4, "apache-2")]
    assert scan_licenses(docs).where("size(phrases) > 0").count() == 0
    words = b"cc by nc".split()
    assert LicenseScanner(PHRASES, {}).scan(words)[0] == [(0, "cc-by-nc")]


def test_every_copy_of_a_notice_has_a_span():
    notice = next(iter(NOTICES)).encode().split()
    edited = [*notice[:12], b"really", *notice[13:]]
    _, cover, spans = LicenseScanner(PHRASES, NOTICES).scan([*notice, b"x", *edited, *edited, b"y", *notice])
    n = len(notice)
    assert spans == [(a, a + n, "mit") for a in (0, n + 1, 2 * n + 1, 3 * n + 2)] and cover == {"mit": 1.0}


def test_many_copies_of_a_notice_in_one_long_text():
    notice = next(t for t, label in NOTICES.items() if label == "isc").encode().split()
    _, _, spans = LicenseScanner(PHRASES, NOTICES).scan((notice + [b"other", b"words"]) * 3000)
    assert [s[0] for s in spans] == [i * (len(notice) + 2) for i in range(3000)]


def test_each_notice_shows_its_own_license_only():
    scanner = LicenseScanner(PHRASES, NOTICES)
    for notice, label in NOTICES.items():
        assert set(scanner.scan(notice.encode().split())[1]) == {label}, notice
    gnu = "redistribute it and or modify it under the terms of the gnu %sgeneral public license as published by the free software foundation"
    both = f"you can {gnu % 'affero '} or you can {gnu % ''}".encode().split()
    assert set(scanner.scan(both)[1]) == {"agpl", "gpl"}


def test_passages_of_license_texts(spark):
    """A stretch from anywhere in a license shows that license or, where
    others hold the same words, nothing; whole texts show themselves."""
    texts = {label: plain_words(t.encode()) for label, t in license_texts().items()}
    scanner = PassageScanner(license_texts())
    joined = {label: b" %b " % b" ".join(words) for label, words in texts.items()}
    for label, words in texts.items():
        assert {s[2] for s in scanner.scan(words)} == {label}
        for start in range(0, len(words) - 60, 97):
            part = words[start : start + 60]
            holders = [x for x, text in joined.items() if b" %b " % b" ".join(part) in text]
            want = [(2, 62, label, 1.0)] if holders == [label] else []
            assert scanner.scan([b"other", b"words", *part, b"end"]) == want
    middle = texts["apache-2"][600:660]
    edited = [*middle[:30], b"really", *middle[31:]]
    assert scanner.scan(edited) == [(0, 60, "apache-2", 59 / 60)]
    assert scanner.scan(middle[:39]) == scanner.scan([]) == PassageScanner({}).scan(middle) == []
    docs = spark.createDataFrame([(1, b" ".join(edited).decode()), (2, None)], "doc_id long, text string")
    found = rows(scan_licenses(docs), "spans", "cover")
    assert [tuple(s) for s in found[1][0]] == [(0, 60, "apache-2")] and found[1][1] == 59 / 60 and found[2] == ([], 0.0)


def test_benchmark_windows(spark, texts, docs):
    split = lambda t: re.findall(r"[0-9a-z\u0080-\U0010FFFF]+", (t or "").lower())
    long, other = split(texts[30]), split(texts[46])
    items = [(1, " ".join(long[3:30])), (2, " ".join(other[10:23])), (3, "日本語 テキスト"), (4, None), (5, "..."), (6, "ha"), (6, "ha"), (None, "ha")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(str(item) if item else None)
    want = {}
    for i, t in texts.items():
        words, hit, held = split(t), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    held |= windows[tuple(words[k : k + n])] - {None}
        want[i] = (len(words), len(hit), sorted(held))
    assert rows(find_benchmark_items(docs, benchmark), "n_words", "n_hit", "items") == want
    assert {w[1] for i, w in want.items() if i in (4, 5)} == {1} and want[30][1] >= 27
    assert find_benchmark_items(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def weighted_by_definition(training, texts):
    """Log10 probabilities of texts under the context tree, node by node. Only
    the decisions that lead to a byte are taken from the library."""
    grams = lambda ts: [(bytes([10] * DEPTH) + t)[i : i + DEPTH + 1] for t in ts for i in range(len(t))]
    paths = ContextTree(np.bincount(np.frombuffer(b"".join(training), np.uint8), minlength=256)).paths
    counts = defaultdict(lambda: [0, 0])
    longer = defaultdict(set)
    for g in grams(training):
        for decision, side in paths[g[-1]]:
            for d in range(DEPTH + 1):
                counts[decision, g[DEPTH - d : DEPTH]][side] += 1
                if d:
                    longer[decision, g[DEPTH - d + 1 : DEPTH]].add((decision, g[DEPTH - d : DEPTH]))

    def estimate(node):
        low, high = counts[node]
        return math.lgamma(low + 0.5) + math.lgamma(high + 0.5) - math.lgamma(low + high + 1) - math.log(math.pi)

    @cache
    def weighted(node):
        if len(node[1]) == DEPTH:
            return estimate(node)
        return math.log(0.5) + np.logaddexp(estimate(node), sum(map(weighted, longer[node])))

    def chance_of_high(decision, context):
        mixed, left = 0.0, 1.0
        for d in range(DEPTH + 1):
            node = decision, context[DEPTH - d :]
            if node in counts:
                share = left * (1 if d == DEPTH else 0.5 * math.exp(estimate(node) - weighted(node)))
                mixed, left = mixed + share * (counts[node][1] + 0.5) / (sum(counts[node]) + 1), left - share
        return mixed / (1 - left) if left < 1 else 0.5

    seen = {b for t in training for b in t}
    scores = []
    for t in texts:
        sides = [(chance_of_high(k, g[:-1]), side) for g in grams([t]) for k, side in paths[g[-1]]]
        foreign = sum(b not in seen for b in t) * math.log10(256 - len(seen))
        scores.append(sum(math.log10(p if side else 1 - p) for p, side in sides) - foreign)
    return scores


def test_scores_follow_the_definition_of_the_context_tree(spark, monkeypatch):
    monkeypatch.setattr("basketlens.llm.lm_scoring.BRANCH_GRAMS", 50)
    rng = np.random.default_rng(3)
    texts = ["".join(chr(97 + int(c)) for c in rng.geometric(0.3, 90).clip(1, 20)) for _ in range(40)]
    texts += [texts[0] * 3, texts[1][:30] + "zzz 0 zz", "é", "b" * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    lines = [t.encode() + b"\n" for t in texts]
    found = rows(score_texts(docs, F.col("doc_id") < 30), "score")
    assert [found[i][0] for i in range(len(texts))] == pytest.approx(weighted_by_definition(lines[:30], lines), rel=1e-5)


def test_chances_of_all_next_bytes_add_up_to_one():
    of_byte = np.bincount(np.frombuffer(b"abcabcabcabd\n", np.uint8), minlength=256)
    tree = ContextTree(of_byte)
    grams, n = np.unique(gram_codes([b"abcabcabcabd\n"] * 9)[0], return_counts=True)
    contexts = np.unique(grams >> np.uint64(8))
    every = (contexts[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)).ravel()
    times = np.zeros(len(every), np.int64)
    times[np.searchsorted(every, grams)] = n
    tree.join(*tree.weigh(every, times).values())
    assert np.allclose((10 ** tree.log10(every, times)).reshape(-1, 256).sum(axis=1), 1)


def test_scores_of_known_and_unknown_words(spark, docs, texts, no_docs):
    training = F.col("doc_id") < 40
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]
    counts = Counter(w for i, t in texts.items() if i < 40 for w in split(t))
    total = sum(counts.values())
    found = rows(score_texts(docs, training), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    for i, t in texts.items():
        words = split(t)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert found[i][:3] == (len(words), sum(w in counts for w in words), total)
        assert found[i][3] == pytest.approx(base) and found[i][4] < 0
    assert score_texts(no_docs, training).count() == 0
    assert score_texts(docs, F.lit(False)).where("score < 0").count() == len(texts)


@needs_tokenizers
def test_pipeline_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = table(spark, folder, "documents")
    kept, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        assert docs.columns == columns, name
        assert 0.5 * kept <= docs.count() <= kept, name
        kept = docs.count()
    final = corpus_pipeline.run(spark, folder)
    assert final.count() == kept
    assert final.join(docs.withColumnRenamed("text", "before"), "doc_id").where("text <> coalesce(before, '')").count() == 0
