"""Readers for the landed tables.

Parquet and CSV inputs are conformed to the declared schemas of
``schemas.py``: header aliases are renamed, missing columns raise an error
naming them, and every column is cast to its declared type. Column pruning
and filters written later still reach the Parquet scan, because conforming
is a plain projection.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.columns import whole_number
from basketlens.sources import schemas


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns the job needs."""


def conform(df: DataFrame, schema: T.StructType, aliases: dict[str, str] | None = None, what: str = "input") -> DataFrame:
    """Rename known header aliases, check that every column of ``schema`` is
    present, and project to ``schema`` (order and types)."""
    wanted = {f.name for f in schema.fields}
    renames = {}
    for col in df.columns:
        target = (aliases or {}).get(col)
        if target and target in wanted and target not in df.columns:
            renames[col] = target
    if renames:
        df = df.withColumnsRenamed(renames)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing column(s): {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _read_any(spark: SparkSession, path: str, fmt: str | None) -> DataFrame:
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        # Everything is read as text first; conform() applies the declared
        # types so that no schema inference pass over the data is needed.
        return (
            spark.read.option("header", True)
            .option("encoding", "UTF-8")
            .option("escape", '"')
            .option("multiLine", True)
            .option("inferSchema", False)
            .csv(path)
        )
    return spark.read.format(fmt).load(path)


def read_invoice_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw invoice lines (current headers or any accepted alias)."""
    raw = _read_any(spark, path, fmt)
    return conform(raw, schemas.INVOICE_LINES, schemas.HEADER_ALIASES, "invoice lines")


def read_legacy_export(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The previous year's export, accepting either header set."""
    raw = _read_any(spark, path, fmt)
    texts = [f.name for f in raw.schema if isinstance(f.dataType, T.StringType) and schemas.EXPORT_ALIASES.get(f.name, f.name) == "customer_id"]
    raw = raw.withColumns({c: F.col(f"`{c}`").try_cast("double") for c in texts})  # a text such as TEST names no customer
    return conform(raw, schemas.LEGACY_INVOICE_LINES, schemas.EXPORT_ALIASES, "legacy export")


def read_export_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a UTF-8 CSV export with a header row, none lost.

    Fields may hold commas, quotes and line breaks if they are quoted, inner
    quotes doubled. Texts stay as they are (but where lines end with CR LF, those inside
    texts read as LF); an empty field is null. A quantity
    or customer that is no whole number is null (``14530.0`` is one).
    ``unreadable`` says why a record can't be used: the quantity's text, or the
    record itself if it has too few or too many fields; else it is null.

    A record may span lines, so each file is read by one task: a large export
    should come as many files.
    """
    options = {"header": True, "encoding": "UTF-8", "escape": '"', "multiLine": True}
    header = spark.read.options(**options).csv(path).columns
    fields = T.StructType([T.StructField(c, T.StringType()) for c in [*header, "_malformed"]])
    raw = spark.read.options(**options, columnNameOfCorruptRecord="_malformed").schema(fields).csv(path)
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.LEGACY_INVOICE_LINES])
    named = raw.withColumnsRenamed({c: schemas.EXPORT_ALIASES[c] for c in header if c in schemas.EXPORT_ALIASES})
    missing = [f.name for f in texts if f.name not in named.columns]
    if missing:
        raise MissingColumnsError(f"export is missing column(s): {', '.join(missing)}")
    text = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in texts}
    quantity = whole_number(text["quantity"])
    return named.select(
        text["invoice_no"].alias("invoice_no"),
        text["stock_code"].alias("stock_code"),
        text["description"].alias("description"),
        quantity.alias("quantity"),
        text["invoice_date"].alias("invoice_date"),
        text["unit_price"].try_cast("double").alias("unit_price"),
        whole_number(text["customer_id"]).alias("customer_id"),
        text["country"].alias("country"),
        F.coalesce("_malformed", F.when(quantity.isNull(), text["quantity"])).alias("unreadable"),
    )


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_customer_mart(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), schemas.CUSTOMER_MART, None, "customer mart")


def read_scored_rows(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), schemas.SCORED_ROWS, None, "scored rows")


def read_importances(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), schemas.IMPORTANCES, None, "feature importances")
