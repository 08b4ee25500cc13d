"""Prepares a text corpus for language-model training, stage by stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)`` with
the documents its predecessor kept and returns those it keeps, in the columns
of the ``documents`` table; the last returns the tokens to train on. ``run``
writes every stage's result to the shared checkpoint folder and goes on from
there, so a lost executor never sets the pipeline back by a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.byte_bpe import encode_texts
from basketlens.llm.common import stored, table
from basketlens.llm.decontaminate import find_benchmark_items, is_contaminated
from basketlens.llm.jobs import tokenizer_file
from basketlens.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from basketlens.llm.line_dedup import drop_repeated_lines
from basketlens.llm.simhash import near_duplicates
from basketlens.session import prepare_session


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id isn't among the dropped ones."""
    return docs.join(stored(dropped.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text shows no language at all."""
    found = identify_languages(docs, learn_languages(docs))
    return _without(docs, found.where(F.col("lang_pred") == UNDETERMINED))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop long lines that many documents share, from all but one of them."""
    kept = drop_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else kept


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")))


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a notable share of benchmark passages."""
    return _without(docs, find_benchmark_items(docs, table(spark, folder, "benchmark")).where(is_contaminated()))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    found = encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), decode=True)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language identification", identified_languages),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", one_of_near_duplicates),
    ("benchmark decontamination", uncontaminated),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = table(prepare_session(spark), folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
