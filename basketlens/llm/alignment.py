"""Alignment of the tokens that two tokenizers give the same text.

Both token sequences cover the same bytes, so they can be merged like sorted
lists: a pointer stands on a token of A and one on a token of B, the two
overlap (a link), and the pointer whose token ends first moves on; where both
end at once the text is cut into groups. A task merges all documents of a
block in lockstep: one state vector holds the pointers of every document, each
step moves all of them with a few NumPy operations, and finished ones are
dropped from the vector. Long documents enter as several lanes, each with its
own stretch of A's tokens, so a single text can't keep the others waiting.

How often an id pair is linked in the whole corpus is counted with Spark from
each block's distinct pairs. The counts return to the blocks in the same form;
the documents themselves are never recounted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.byte_bpe import SPLIT_PATTERN
from basketlens.llm.common import map_texts, stored
from basketlens.session import LONG_ROWS

#: Bytes of text in a block (one text may have more).
BLOCK_BYTES = 4_000_000
#: Bytes of text whose tokens a task holds at a time (one text may have more).
RUN_BYTES = 500_000
#: Tokens of A in a lane.
LANE = 256


class Tokens(NamedTuple):
    """Token ids of some texts, one after the other: ``ends`` has the byte at
    which each token ends, counted through all texts, and ``counts`` the
    tokens of each text."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class TokenizerPair:
    """A byte-level BPE (A) and a SentencePiece model (B) that puts a space
    before every text."""

    def __init__(self, byte_bpe_json: str, piece_model: str) -> None:
        with open(byte_bpe_json, encoding="utf-8") as file:
            saved = json.load(file)
        # Byte-level vocabularies write bytes as printable characters: those of Latin-1 as they are, the rest from U+0100 on.
        plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
        special = {t["id"] for t in saved.get("added_tokens", ())}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in saved["model"]["vocab"].items() if i not in special}
        merged = (m.split(" ") if isinstance(m, str) else m for m in saved["model"]["merges"])
        made = [saved["model"]["vocab"][a + b] for a, b in merged]
        if made != sorted(made):
            raise ValueError(f"{byte_bpe_json}: merges aren't in order of token ids")
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = [np.array([len(t) for t in table], np.int64) for table in (self.a_bytes, self.b_bytes)]
        #: Each id as text with each mark that may follow it.
        self.written = {
            mark: np.array([f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes)))], "S") for mark in ",|;"
        }

    def tokens(self, texts: list[bytes | None]) -> tuple[Tokens, Tokens]:
        """Tokens of a space and each text by A and by B. Texts that are null
        or empty, or that a tokenizer doesn't give back byte for byte, have
        none."""
        found = []
        for raw in texts:
            text, expected = (raw or b"").decode(), b" " + raw if raw else b""
            a, b = (self.a.encode_ordinary(" " + text), self.b.encode(text)) if raw else ([], [])
            same = expected == b"".join(map(self.a_bytes.__getitem__, a)) and expected == b"".join(map(self.b_bytes.__getitem__, b))
            found.append((np.array(a if same else [], np.int32), np.array(b if same else [], np.int32)))
        out = []
        for lists, lengths in zip(zip(*found, strict=True), self.lengths, strict=True):
            ids = np.concatenate(lists)
            out.append(Tokens(ids, np.cumsum(lengths[ids]), np.array([len(x) for x in lists])))
        return out[0], out[1]


@lru_cache(maxsize=1)
def tokenizer_pair(byte_bpe_json: str, piece_model: str) -> TokenizerPair:
    """The pair of tokenizers, built once per Python worker."""
    return TokenizerPair(byte_bpe_json, piece_model)


def merge_in_lockstep(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links as positions in ``a`` and in ``b``, and the positions in
    ``a`` and ``b`` of the tokens that end together (two rows)."""
    first = np.cumsum(a.counts) - a.counts
    lanes = -(-a.counts // LANE)
    at = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    i = np.repeat(first, lanes) + at * LANE
    last = np.minimum(i + LANE, np.repeat(first + a.counts, lanes))
    starts = np.append(0, a.ends)[i]
    j = np.searchsorted(b.ends, starts, side="right")  # B's token over the lane's first byte
    links_a, links_b, cuts = [], [], []
    while len(i):
        links_a.append(i)
        links_b.append(j)
        end_a, end_b = a.ends[i], b.ends[j]
        together = end_a == end_b
        cuts.append(np.stack([i[together], j[together]]))
        i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        going = i < last
        if not going.all():
            i, j, last = i[going], j[going], last[going]
    none = np.empty(0, np.int64)
    return np.concatenate([none, *links_a]), np.concatenate([none, *links_b]), np.concatenate([np.empty((2, 0), np.int64), *cuts], axis=1)


def written_groups(pair: TokenizerPair, a: Tokens, b: Tokens, cuts: np.ndarray) -> Iterator[bytes]:
    """Each text's groups, as ``a1,a2|b1;a3|b2,b3``."""
    ends_a, ends_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
    ends_a[cuts[0]], ends_b[cuts[1]] = True, True
    group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    per_a, per_b = (np.bincount(g, minlength=cuts.shape[1]) for g in (group_a, group_b))
    out = np.zeros(len(a.ids) + len(b.ids), pair.written[","].dtype)
    place_a = np.arange(len(a.ids)) + (np.cumsum(per_b) - per_b)[group_a]
    place_b = np.arange(len(b.ids)) + np.cumsum(per_a)[group_b]
    out[place_a] = np.where(ends_a, pair.written["|"][a.ids], pair.written[","][a.ids])
    out[place_b] = np.where(ends_b, pair.written[";"][b.ids], pair.written[","][b.ids])
    ends = np.cumsum(a.counts + b.counts)
    for start, end in zip([0, *ends[:-1]], ends, strict=True):
        yield out[start:end].tobytes().replace(b"\0", b"")[:-1]


def _runs(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of about so many bytes (one text may have more)."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size, prepend=-1))
    return pairwise([*starts.tolist(), len(texts)])


def _aligned_texts(pair: TokenizerPair, texts: list[bytes | None], digests: bool) -> dict:
    """Figures and groups of every text, and its distinct id pairs with the
    times that each is linked."""
    a, b = pair.tokens(texts)
    links_a, links_b, cuts = merge_in_lockstep(a, b)
    text_of = np.repeat(np.arange(len(texts)), a.counts)
    linked = text_of[links_a]
    codes, pairs = pd.factorize(a.ids[links_a].astype(np.int64) << 32 | b.ids[links_b])
    own = codes + linked * len(pairs)
    own.sort()
    fresh = np.flatnonzero(np.diff(own, prepend=-1))
    of_text, place = np.divmod(own[fresh], max(1, len(pairs)))
    groups = written_groups(pair, a, b, cuts)
    return {
        "n_a": a.counts,
        "n_b": b.counts,
        "n_groups": np.bincount(text_of[cuts[0]], minlength=len(texts)),
        "n_links": np.bincount(linked, minlength=len(texts)),
        "n_pairs": np.bincount(of_text, minlength=len(texts)),
        "pairs": pairs[place],
        "times": np.diff(fresh, append=len(own)).astype(np.int32),
        "groups": [(sha256(t).hexdigest() if digests else t.decode()) if t else "" for t in groups],
    }


def aligned_block(pair: TokenizerPair, texts: pa.Array, digests: bool) -> dict:
    """A block's distinct id pairs with their links in all (``totals``), and for
    each text its figures, its groups and its pairs as places in that list.

    Tokens and links take some fifty times the memory of their text. So only a
    run of texts has them at a time; what stays of it is far smaller.
    """
    parts = [_aligned_texts(pair, texts[start:end].to_pylist(), digests) for start, end in _runs(texts, RUN_BYTES)]
    found = {c: np.concatenate([p[c] for p in parts]) for c in parts[0] if c != "groups"}
    codes, pairs = pd.factorize(found["pairs"])
    totals = np.bincount(codes, found["times"], len(pairs)).astype(np.int64)
    # Common pairs get small numbers.
    order = np.argsort(-totals, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    place = number[codes]
    by_text = np.argsort(place + np.repeat(np.arange(len(texts)), found["n_pairs"]) * len(pairs))
    groups = [g for p in parts for g in p["groups"]]
    return {**found, "groups": groups, "place": place[by_text], "times": found["times"][by_text], "pairs": pairs[order], "totals": totals[order]}


def _blocks(docs: DataFrame, a_file: str, b_file: str, digests: bool, id_col: str, text_col: str) -> DataFrame:
    """One row per block of documents: their ids and what ``aligned_block``
    tells of their texts."""

    def align(batches):
        pair = tokenizer_pair(a_file, b_file)
        for batch in batches:
            for start, end in _runs(batch[text_col], BLOCK_BYTES):
                block = aligned_block(pair, batch[text_col][start:end], digests)
                yield {"block": [uuid4().hex], "ids": [batch[id_col][start:end].to_pylist()], **{c: [values] for c, values in block.items()}}

    kind = dict(docs.dtypes)[id_col]
    schema = (
        f"block string, ids array<{kind}>, n_a array<int>, n_b array<int>, n_groups array<int>, n_links array<int>, "
        "groups array<string>, n_pairs array<int>, place array<int>, times array<int>, pairs array<long>, totals array<long>"
    )
    return stored(map_texts(docs, (id_col, text_col), align, schema, lists=False), **LONG_ROWS)


def align_tokenizers(
    docs: DataFrame, byte_bpe_json: str, piece_model: str, digests: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a SentencePiece model (B)
    correspond in every document.

    Returns the id, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches
    between bytes at which tokens of both end), ``n_links`` (overlapping pairs
    of tokens), ``n_best`` (links whose id pair is the most linked in the
    corpus for its B id, ties included), ``count_sum`` (corpus-wide links of
    the pair, summed over links) and ``groups``: their ids as
    ``a1,a2|b1;a3|b2,b3``, or with ``digests`` the SHA-256 of that text.

    Null and empty texts, and texts that either tokenizer changes, have no
    tokens: zeros and an empty ``groups``. Repeated rows count each; other
    columns are ignored; an empty table gives an empty result.
    """
    blocks = _blocks(docs, byte_bpe_json, piece_model, digests, id_col, text_col)
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "totals")).alias("place", "p"))
    listed = listed.select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.totals").alias("n"))
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    counts = stored(listed.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", b_id))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    rated = counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    found = listed.join(rated, "pair").groupBy("block").agg(F.collect_list(F.struct("place", "count", "best")).alias("rated"))
    columns = ["ids", "n_a", "n_b", "n_groups", "n_links", "groups", "n_pairs", "place", "times"]
    joined = blocks.select("block", *columns).join(found, "block", "left").drop("block")

    def finish(batches):
        for batch in batches:
            for k, rated in enumerate(batch["rated"]):
                row = {c: batch[c][k].values for c in columns}
                count, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if rated.is_valid:
                    place, n, b = (x.to_numpy(zero_copy_only=False) for x in rated.values.flatten())
                    count, best = np.empty(len(place), np.int64), np.empty(len(place), np.int64)
                    count[place], best[place] = n, b
                place, times = row.pop("place").to_numpy(), row.pop("times").to_numpy()
                ends = np.append(0, np.cumsum(row.pop("n_pairs").to_numpy()))
                summed = lambda values, place=place, times=times, ends=ends: np.diff(np.append(0, np.cumsum(values[place] * times))[ends])
                yield {id_col: row.pop("ids"), **row, "n_best": pa.array(summed(best)), "count_sum": pa.array(summed(count))}

    schema = f"{id_col} {dict(docs.dtypes)[id_col]}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return map_texts(joined, joined.columns, finish, schema, lists=False)
