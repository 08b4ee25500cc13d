"""Language identification of documents that may mix languages.

A document is read as a mixture: every letter trigram comes from one of the
learned languages, drawn by unknown proportions. Expectation-maximisation
estimates the proportions from the trigrams' likelihood under each language.
Languages then enter the document's set in order of proportion for as long as
the gain in likelihood outweighs the penalty for one more parameter.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import map_texts

#: Trigram counts are kept in this many buckets per language.
BUCKETS = 1 << 16
#: Label of documents without any letter.
UNDETERMINED = "und"

_LETTER = re.compile(rb"[A-Za-z]")
# ASCII letters in lower case, other scripts as they are, one space for the rest.
_LETTERS = np.array([b if 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32 for b in range(256)], np.uint32)


def has_letter(text: bytes | None) -> bool:
    """Whether a text holds a letter of any script."""
    return bool(text) and (_LETTER.search(text) is not None or any(map(str.isalpha, text.decode())))


def trigram_buckets(text: bytes | None) -> np.ndarray:
    """Bucket of every byte trigram of the text's letters, in order. Runs of
    other characters count as one space, also at both ends."""
    if not text:
        return np.empty(0, np.uint32)
    letters = np.concatenate(([32], _LETTERS[np.frombuffer(text, np.uint8)], [32])).astype(np.uint32)
    letters = letters[np.concatenate(([True], (letters[1:] != 32) | (letters[:-1] != 32)))]
    if len(letters) < 3:
        return np.empty(0, np.uint32)
    code = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in the labelled rows and, per trigram bucket, each one's log
    likelihood (a table of ``BUCKETS`` rows, one column per language).

    All rows with a text and a label count. Counting is additive, so each
    task sends one number per language and bucket that it met.
    """

    def count(batches):
        sums: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch[text_col], batch[lang_col], strict=True):
                found = np.bincount(trigram_buckets(text), minlength=BUCKETS) if text else 0
                sums[lang] = sums.get(lang, np.zeros(BUCKETS, np.int64)) + found
        for lang, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield {"lang": [lang] * len(seen), "bucket": seen, "n": counts[seen]}

    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = map_texts(rows, (text_col, lang_col), count, "lang string, bucket int, n long")
    total = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(total["lang"].unique())
    table = np.zeros((BUCKETS, len(langs)))
    table[total["bucket"], np.searchsorted(langs, total["lang"]) if langs else []] = total["n"]
    smoothed = table + 0.1
    return langs, np.log(smoothed / smoothed.sum(axis=0))


def _mixture(counts: np.ndarray, likelihood: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Proportions of the given languages and the log likelihood they reach."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    n = counts.sum()
    for _ in range(rounds):
        mixed = likelihood @ share
        new = share * ((counts / mixed) @ likelihood) / n
        done = np.abs(new - share).max() < 1e-3
        share = new
        if done:
            break
    return share, float(counts @ np.log(likelihood @ share))


def language_mixture(buckets: np.ndarray, log_table: np.ndarray, penalty: float = 8.0) -> dict[int, float]:
    """Languages of one document (columns of the table) and their shares.

    ``penalty`` times half the log of the trigram count is what one more
    language has to gain in log likelihood. Neighbouring trigrams depend on
    each other, hence a penalty above the textbook's 1.
    """
    seen, counts = np.unique(buckets, return_counts=True)
    logs = log_table[seen]
    likelihood = np.exp(logs - logs.max(axis=1, keepdims=True))
    share, _ = _mixture(counts, likelihood)
    order = np.argsort(-share, kind="stable")
    kept = order[:1]
    shares, best = np.ones(1), float(counts @ np.log(likelihood[:, order[0]]))
    for k in range(2, len(order) + 1):
        more, reached = _mixture(counts, likelihood[:, order[:k]])
        if reached - best <= penalty * 0.5 * np.log(counts.sum() + 1):
            break
        kept, shares, best = order[:k], more, reached
    return {int(k): float(s) for k, s in zip(kept, shares, strict=True)}


def identify_languages(
    docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``lang_pred`` (the language with the largest share),
    ``score`` (that share, 0 to 1) and ``languages`` (the whole set, largest
    share first).

    A text that is null, empty or without a letter, and any text when no
    language was learned, gives ``und``, score 0 and an empty set. Ties go to
    the first language in alphabetical order. Only the text is read.
    """
    langs, table = model
    # BUCKETS rows and a column per learned language: its size doesn't depend on the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def identify(batches):
        table = shared.value
        for batch in batches:
            found = []
            for text in batch[text_col]:
                shares = language_mixture(trigram_buckets(text), table) if langs and has_letter(text) else {}
                found.append(sorted(shares.items(), key=lambda x: (-x[1], x[0])))
            yield {
                id_col: batch[id_col],
                "lang_pred": [langs[f[0][0]] if f else UNDETERMINED for f in found],
                "score": [min(1.0, f[0][1]) if f else 0.0 for f in found],
                "languages": [[langs[k] for k, _ in f] for f in found],
            }

    kind = dict(docs.dtypes)[id_col]
    schema = f"{id_col} {kind}, lang_pred string, score double, languages array<string>"
    return map_texts(docs, (id_col, text_col), identify, schema)
