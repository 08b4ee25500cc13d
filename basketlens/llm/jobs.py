"""Jobs over a folder of corpus tables (``documents``, ``benchmark``,
``embeddings``).

Each job takes ``(spark, tables_folder)`` and returns the whole result of one
operator with its production settings. Tokenizer files come from the folder
in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.alignment import align_tokenizers
from basketlens.llm.byte_bpe import encode_texts
from basketlens.llm.common import table
from basketlens.llm.decontaminate import find_benchmark_items, is_contaminated
from basketlens.llm.exact_dedup import exact_groups
from basketlens.llm.language_id import identify_languages, learn_languages
from basketlens.llm.licenses import scan_licenses
from basketlens.llm.line_dedup import drop_repeated_lines
from basketlens.llm.lm_scoring import score_texts
from basketlens.llm.passage_dedup import remove_repeated_passages
from basketlens.llm.sharding import shuffle_into_shards
from basketlens.llm.simhash import near_duplicates
from basketlens.llm.token_counts import token_counts
from basketlens.llm.whitening import whiten
from basketlens.session import prepare_session


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(prepare_session(spark), folder, "documents")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document, and which exceed a context of 2,048."""
    return token_counts(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_documents(spark, folder))


def license_signs(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document, with the first and last
    word at which a phrase starts."""
    found = scan_licenses(_documents(spark, folder))
    named = F.sort_array(F.array_distinct(F.col("phrases.label")))
    every = F.sort_array(F.array_distinct(F.concat("phrases.label", "spans.label")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.col("cover").alias("score"),
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return encode_texts(_documents(spark, folder), ranks, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(remainders: int, left_out: int) -> Column:
    """Whether a document is kept out of training: its id's CRC-32, modulo
    ``remainders``, is ``left_out``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % remainders == left_out


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the four fifths that are not
    held out."""
    docs = _documents(spark, folder)
    model = learn_languages(docs.where(~held_out(5, 0)))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "languages")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts every document belongs to."""
    return exact_groups(_documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every text under models learned from the six sevenths
    of the documents that are not held out."""
    docs = _documents(spark, folder)
    return score_texts(docs, ~held_out(7, 2)).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, and whether they contaminate it."""
    found = find_benchmark_items(_documents(spark, folder), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that every document loses because many documents hold them."""
    kept = drop_repeated_lines(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document loses because an earlier one holds the passage."""
    kept = remove_repeated_passages(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in up to 32 uncorrelated directions of unit variance,
    one row per vector and direction."""
    found = whiten(table(prepare_session(spark), folder, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error"
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle into eight
    shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _documents(spark, folder).select("doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model
    correspond in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return align_tokenizers(_documents(spark, folder), *files, digests=True).withColumnRenamed("groups", "groups_sha256")
