"""Token counts of documents without token ids.

A tokenizer that treats white space as a hard border gives a text the tokens
of its white-space separated pieces, one after the other. Each distinct piece
of a partition is therefore encoded once, its count is looked up for every
document that holds it, and counts times frequencies add up to the document's
total. No id list of a document ever exists and nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

from pyspark.sql import DataFrame

from basketlens.llm.common import map_texts, spaced_words

#: Piece counts kept per Python worker; beyond it the table starts anew.
KEPT_PIECES = 1_000_000


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids("a \n b") != ids("a") + ids("b"):
        raise ValueError("this tokenizer keeps white space in its tokens; pieces can't be counted apart")
    return tokenizer, {}


def token_counts(
    docs: DataFrame, tokenizer_json: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_json`` is a tokenizer file every executor can open. A null
    text counts as empty: 0 bytes, 0 tokens. Repeated rows are counted each;
    other columns are ignored; an empty table gives an empty result.
    """

    def count(batches):
        tokenizer, pieces = _tokenizer(tokenizer_json)
        for batch in batches:
            words = [Counter(spaced_words(t)) for t in batch[text_col]]
            new = list(set().union(*words) - pieces.keys()) if words else []
            if len(pieces) + len(new) > KEPT_PIECES:
                pieces.clear()
                new = list(set().union(*words))
            for i in range(0, len(new), 20_000):
                part = new[i : i + 20_000]
                encoded = tokenizer.encode_batch([w.decode() for w in part], add_special_tokens=False)
                pieces.update(zip(part, map(len, encoded), strict=True))
            totals = [sum(n * pieces[w] for w, n in c.items()) for c in words]
            yield {
                id_col: batch[id_col],
                "n_bytes": [len(t or b"") for t in batch[text_col]],
                "n_tokens": totals,
                "over_limit": [n > limit for n in totals],
            }

    kind = dict(docs.dtypes)[id_col]
    return map_texts(docs, (id_col, text_col), count, f"{id_col} {kind}, n_bytes long, n_tokens long, over_limit boolean")
