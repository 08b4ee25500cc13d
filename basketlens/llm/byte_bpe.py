"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

A text is cut by the tokenizer's split pattern. The distinct pieces of a
partition are encoded together by a recursive query: every round lays the
pieces out as rows of position and pair, joins these to the merge table and
contracts each piece's leftmost pair of least rank, until no pair can merge.
Decoding joins token rows to the vocabulary and puts the bytes together by an
ordered aggregate.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterable, Iterator
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from basketlens.llm.common import map_texts

#: Split pattern of the GPT-2 family of byte-level tokenizers.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of encoded pieces kept per task, in two halves: the older half goes
#: when the newer one is full, so that common pieces stay.
CACHE_BYTES = 80_000_000
#: What an entry takes beside its piece and ids.
ENTRY_BYTES = 180
#: Bytes of text split at a time, pieces in one encoding query and tokens in
#: one decoding query: bounds on a task's memory.
BYTES_AT_ONCE, PIECES_AT_ONCE, TOKENS_AT_ONCE = 2_000_000, 20_000, 400_000
#: A piece takes a round per merge, each over all of its tokens, so time grows
#: with the square of its length. tiktoken's own routine merges longer ones.
LONG_PIECE = 1000

ENCODE = """
WITH RECURSIVE words(piece, ids) AS (
    SELECT piece, ids FROM pieces
    UNION ALL
    SELECT piece, ids[:(least & 4294967295) - 1] || [(least >> 32)::INTEGER] || ids[(least & 4294967295) + 2:]
    FROM words JOIN (
        SELECT piece, min(found + pos) AS least
        FROM (SELECT piece, generate_subscripts(ids[2:], 1) AS pos, unnest(ids[:-2])::BIGINT << 32 | unnest(ids[2:]) AS pair FROM words)
        JOIN merges USING (pair)
        GROUP BY piece
    ) USING (piece)
)
SELECT piece, arg_min(ids, len(ids)) AS ids FROM words GROUP BY piece
"""

DECODE = """
SELECT text, string_agg(bytes, '' ORDER BY pos) AS decoded
FROM token_rows JOIN {} USING (id)
GROUP BY text
"""


class ByteBpe:
    """One tokenizer's tables in an in-process DuckDB database.

    Tokens' bytes are kept as text with one character (U+0000 to U+00FF) per
    byte, since DuckDB's string aggregates work on text.
    """

    def __init__(self, ranks_file: str, pattern: str) -> None:
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.pattern, self.split = pattern, regex.compile(pattern).findall
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self.codes: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.kept_bytes = 0

    @cached_property
    def whole(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def merges(self) -> np.ndarray:
        """Makes the merge table; returns the token of each single byte."""
        ranks = self.ranks
        splits = ((t[:i], t[i:], rank) for t, rank in ranks.items() for i in range(1, len(t)))
        found = np.array([(ranks[a] << 32 | ranks[b], rank << 32) for a, b, rank in splits if a in ranks and b in ranks])
        self._table("merges", ("pair", "found"), found.T.copy())
        return np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    @cached_property
    def vocabulary(self) -> str:
        """Makes the table of tokens' bytes; returns its name."""
        self._table("vocabulary", ("id", "bytes"), (list(self.ranks.values()), [t.decode("latin-1") for t in self.ranks]))
        return "vocabulary"

    def _table(self, name: str, columns: Iterable[str], values: Iterable) -> None:
        rows = pa.table({c: pa.array(v) for c, v in zip(columns, values, strict=True)})
        self.db.register("rows", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM rows")
        self.db.unregister("rows")

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each distinct piece, as 32-bit numbers."""
        out, rest = {}, []
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                out[piece] = self.ranks[raw].to_bytes(4, sys.byteorder)
            elif len(raw) > LONG_PIECE:
                out[piece] = np.array(self.whole._encode_single_piece(raw), np.int32).tobytes()
            else:
                rest.append(raw)
        rest.sort(key=len)  # pieces of a query then take about the same number of rounds
        for i in range(0, len(rest), PIECES_AT_ONCE):
            part = rest[i : i + PIECES_AT_ONCE]
            ids = self.merges[np.frombuffer(b"".join(part), np.uint8)]
            starts = np.cumsum([0, *map(len, part)], dtype=np.int32)
            self._table("pieces", ("piece", "ids"), (np.arange(len(part)), pa.ListArray.from_arrays(starts, ids)))
            found = self.db.sql(ENCODE).to_arrow_table()
            lists = found["ids"].combine_chunks()
            codes, ends = lists.flatten().to_numpy().tobytes(), (np.cumsum(lists.value_lengths().to_numpy()) * 4).tolist()
            for k, start, end in zip(found["piece"].to_pylist(), [0, *ends[:-1]], ends, strict=True):
                out[part[k].decode()] = codes[start:end]
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, special tokens' strings read as plain text."""
        split = [self.split(t) for t in texts]
        if self.kept_bytes > CACHE_BYTES // 2:
            self.older, self.codes, self.kept_bytes = self.codes, {}, 0
        needed = set().union(*split) - self.codes.keys()
        new = {p: self.older[p] for p in needed & self.older.keys()}
        new |= self.encode_pieces(needed - new.keys())
        self.codes |= new
        self.kept_bytes += sum(map(len, new)) + sum(map(len, new.values())) + ENTRY_BYTES * len(new)
        return [np.frombuffer(b"".join(map(self.codes.__getitem__, pieces)), np.int32) for pieces in split]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Bytes of texts whose token ids stand one after the other in
        ``ids``, each up to its place in ``ends``. One query takes a bounded
        number of tokens; a text that spans queries is put together again."""
        out: list[list[str]] = [[] for _ in ends]
        for start in range(0, len(ids), TOKENS_AT_ONCE):
            pos = np.arange(start, min(start + TOKENS_AT_ONCE, len(ids)))
            self._table("token_rows", ("text", "pos", "id"), (np.searchsorted(ends, pos, "right"), pos, ids[pos]))
            for text, decoded in self.db.execute(DECODE.format(self.vocabulary)).fetchall():
                out[text].append(decoded)
        return ["".join(x).encode("latin-1") for x in out]


def encoded_batches(bpe: ByteBpe, batches: Iterable[dict], id_col: str, text_col: str) -> Iterator[dict]:
    """``id, ids`` of a bounded number of bytes of text at a time."""
    for batch in batches:
        share = pc.binary_length(batch[text_col]).fill_null(0).to_numpy().cumsum(dtype=np.int64) // BYTES_AT_ONCE
        starts = np.flatnonzero(np.diff(share, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(share)], strict=False):
            ids = bpe.encode([(t or b"").decode() for t in batch[text_col][start:end].to_pylist()])
            offsets = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)))
            yield {id_col: batch[id_col][start:end], "ids": lists}


def decoded(bpe: ByteBpe, ids: pa.ListArray) -> list[bytes]:
    """The bytes that each list of ids stands for."""
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return bpe.decode(ids.flatten().to_numpy(zero_copy_only=False), ends)


def encode_texts(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """``doc_id, ids`` (token ids) of every document, and with ``decode`` also
    ``decoded``, the bytes the ids stand for. Null and empty texts have no
    ids. Other columns are ignored.

    Each task makes its own tokenizer: Python workers are used again, and its
    tables shouldn't stay in memory while they do other work.
    """

    def encode(batches):
        bpe = ByteBpe(ranks_file, pattern)
        for out in encoded_batches(bpe, batches, id_col, text_col):
            yield {**out, "decoded": decoded(bpe, out["ids"])} if decode else out

    schema = f"{id_col} {dict(docs.dtypes)[id_col]}, ids array<int>" + ", decoded binary" * decode
    return map_texts(docs, (id_col, text_col), encode, schema, lists=False)


def decode_ids(encoded: DataFrame, ranks_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id, ids, decoded`` of every row: the bytes its ids stand for. A
    null list decodes to no bytes."""

    def decode(batches):
        bpe = ByteBpe(ranks_file, SPLIT_PATTERN)
        for batch in batches:
            yield {**batch, "decoded": decoded(bpe, batch[ids_col])}

    kind = dict(encoded.dtypes)[id_col]
    schema = f"{id_col} {kind}, {ids_col} array<int>, decoded binary"
    return map_texts(encoded, (id_col, ids_col), decode, schema, lists=False)
