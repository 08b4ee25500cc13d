"""Continuous cleaning of landed invoice files, and the tables kept up to
date from the clean line stream.

The stream reads landed files (Parquet or CSV with the raw invoice-line
schema) in arrival order. Each micro-batch is handled by ``foreachBatch``.
Every attempt at a batch appends its output under its own attempt id and,
once all of it is written, publishes a commit marker naming the batch and
the attempt. Readers take exactly one committed attempt per batch.
Structured Streaming replays a batch with the same files and the same id
after a failure, so any committed attempt of a batch holds the same rows,
and an attempt that failed half-way is never read: every table is
exactly-once across stops and restarts, and nothing is ever deleted or
overwritten.

Re-delivered copies (rows equal in the eight sale columns to a row loaded
earlier) are recognised across batches through a key table of the sales
already seen. It is partitioned by sale day and batch id: a copy carries
the same sale time as the row it repeats, so a batch reads only the key
partitions of the days it contains, written by earlier batches.

Downstream tables (per-invoice totals, daily revenue per country,
customer activity) are kept merge-on-read: each batch writes its partial
aggregate under its own batch id, and the current table is the
re-aggregation of all parts. Distinct counts are kept exact by storing the
parts at (group, invoice) or (group, customer) grain.

Win-backs are reported as they happen: every batch writes the current list of
win-backs of each customer it has purchases of, which replaces that customer's
earlier list. So a late line can add, change or remove one.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.columns import MONEY, customer_id_from_text, parse_invoice_ts
from basketlens.operators.cleaning import CLEAN_COLUMNS, flag_redelivered, has_bad_price, is_cancelled, is_non_positive, sent_to_tasks, split_by_invoice
from basketlens.session import written as stored
from basketlens.sources.schemas import INVOICE_LINES, SALE_COLUMNS

CLEAN = "clean_lines"
SEEN = "seen_sales"
INVOICE_PARTS = "invoice_parts"
DAILY_PARTS = "daily_parts"
ACTIVITY_PARTS = "activity_parts"
MONTH_PARTS = "month_parts"
WINBACKS = "winbacks"

#: Whole days of silence after which a purchase counts as a win-back.
SILENCE_DAYS = 90


COMMITS = "_commits"


def _paths(root: str) -> dict[str, str]:
    return {name: os.path.join(root, name) for name in (CLEAN, SEEN, INVOICE_PARTS, DAILY_PARTS, ACTIVITY_PARTS, MONTH_PARTS, WINBACKS)}


def _new_attempt() -> str:
    """A fresh attempt id; later attempts sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _write_batch(df: DataFrame, path: str, batch_id: int, attempt: str, extra_partitions: tuple[str, ...] = ()) -> None:
    """Append ``df`` as the rows of one attempt at batch ``batch_id``."""
    (
        df.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)})
        .write.mode("append")
        .partitionBy(*extra_partitions, "batch_id", "attempt")
        .parquet(path)
    )


def _file_system(path: str):
    """Hadoop's file system for ``path`` (local, HDFS, object store) and the
    path as it takes it."""
    spark = SparkSession.getActiveSession()
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _exists(path: str) -> bool:
    files, target = _file_system(path)
    return files.exists(target)


def _names(folder: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    files, target = _file_system(folder)
    return [s.getPath().getName() for s in files.listStatus(target)] if files.exists(target) else []


def _mark(path: str) -> None:
    """Create an empty marker file, which must not exist yet."""
    files, target = _file_system(path)
    files.create(target, False).close()


def _commit(root: str, batch_id: int, attempt: str) -> None:
    _mark(os.path.join(root, COMMITS, f"{batch_id}__{attempt}"))


def committed_attempts(root: str) -> dict[int, str]:
    """Batch id -> the attempt readers use (the latest committed one)."""
    chosen: dict[int, str] = {}
    for name in _names(os.path.join(root, COMMITS)):
        batch, _, attempt = name.partition("__")
        if batch.isdigit() and attempt:
            chosen[int(batch)] = max(attempt, chosen.get(int(batch), ""))
    return chosen


def _read_committed(spark: SparkSession, path: str, root: str, below: int | None = None) -> DataFrame | None:
    """Rows of committed attempts only (optionally of batches before
    ``below``). The list of chosen attempts has one row per batch and goes to
    every task. Joined by a shuffle, all rows of a batch would meet in one."""
    chosen = committed_attempts(root)
    if below is not None:
        chosen = {b: a for b, a in chosen.items() if b < below}
    if not chosen or not _exists(path):
        return None
    keys = spark.createDataFrame(sorted(chosen.items()), "batch_id bigint, attempt string")
    return spark.read.parquet(path).join(F.broadcast(keys), ["batch_id", "attempt"], "left_semi")


def _candidates(batch: DataFrame) -> DataFrame:
    """Lines that pass every rule except re-delivery, with their sale day."""
    customer = customer_id_from_text("customer_id")
    keep = customer.isNotNull() & ~is_cancelled("invoice") & ~is_non_positive("quantity") & ~has_bad_price("price")
    ts = parse_invoice_ts("invoice_date")
    return batch.filter(keep).withColumns({"_customer": customer, "invoice_ts": ts}).withColumn(
        "sale_day", F.to_date("invoice_ts").cast("string")
    )


def _sale_key_match(left: str, right: str) -> F.Column:
    """Same sale (null-safe on all eight columns), loaded earlier."""
    cond = F.col(f"{left}.sale_day") == F.col(f"{right}.sale_day")
    for c in SALE_COLUMNS:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond & (F.col(f"{right}.first_loaded_at") < F.col(f"{left}.loaded_at"))


def _unseen(lines: DataFrame, seen: DataFrame) -> DataFrame:
    """Lines whose sale isn't among those ``seen`` earlier. Copies share their
    invoice, and few invoices come in several batches: only lines of those are
    compared, all others pass as they are."""
    known, _ = split_by_invoice(lines.select("invoice").distinct(), seen.select("invoice").distinct())
    known = sent_to_tasks(stored(known))
    aside, others = split_by_invoice(lines, known)
    seen, _ = split_by_invoice(seen, known)
    return others.unionByName(aside.alias("c").join(seen.alias("s"), _sale_key_match("c", "s"), "left_anti"))


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Clean one micro-batch and append its results under ``root`` as one
    attempt, published by a commit marker once everything is written."""
    spark = batch.sparkSession
    paths = _paths(root)
    attempt = _new_attempt()
    cand = _candidates(batch)
    # Within the batch: only rows with their sale's earliest loaded_at count.
    cand = flag_redelivered(cand).filter(~F.col("redelivered")).drop("redelivered").cache()
    days = [r["sale_day"] for r in cand.select("sale_day").distinct().collect()]
    kept = cand
    earlier = _read_committed(spark, paths[SEEN], root, below=batch_id) if days else None
    if earlier is not None:
        seen = earlier.filter(F.col("sale_day").isin(days)).select(*SALE_COLUMNS, "sale_day", F.col("first_loaded_at"))
        kept = _unseen(cand, seen)
    new_keys = kept.select(*SALE_COLUMNS, "sale_day", F.col("loaded_at").alias("first_loaded_at"))
    _write_batch(new_keys, paths[SEEN], batch_id, attempt, ("sale_day",))
    clean = kept.select(
        F.col("invoice").alias("invoice_no"),
        "stock_code",
        "description",
        F.col("quantity").cast("bigint").alias("quantity"),
        "invoice_ts",
        F.col("price").alias("unit_price"),
        (F.col("quantity") * F.col("price")).alias("revenue"),
        F.col("_customer").alias("customer_id"),
        "country",
        "loaded_at",
        "source_file",
    )
    clean_path = paths[CLEAN]
    _write_batch(clean, clean_path, batch_id, attempt)
    written = spark.read.parquet(clean_path).filter((F.col("batch_id") == batch_id) & (F.col("attempt") == attempt))
    rev = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price").cast(MONEY)
    _write_batch(
        written.groupBy("invoice_no").agg(
            F.min("customer_id").alias("customer_id"),
            F.min("invoice_ts").alias("invoice_ts"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("items"),
            F.sum(rev).alias("revenue"),
            F.max("loaded_at").alias("last_loaded_at"),
        ),
        paths[INVOICE_PARTS],
        batch_id,
        attempt,
    )
    _write_batch(
        written.groupBy(F.to_date("invoice_ts").alias("sale_date"), "country", "invoice_no", "customer_id").agg(
            F.sum(rev).alias("revenue"), F.count(F.lit(1)).alias("lines")
        ),
        paths[DAILY_PARTS],
        batch_id,
        attempt,
    )
    _write_batch(
        written.groupBy("customer_id", "invoice_no").agg(
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
            F.sum(rev).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        ),
        paths[ACTIVITY_PARTS],
        batch_id,
        attempt,
    )
    purchases = written.groupBy("customer_id", "invoice_ts").agg(F.sum(rev).alias("revenue"))
    _write_batch(
        purchases.groupBy("customer_id", F.trunc("invoice_ts", "month").alias("month")).agg(
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
            F.min_by("revenue", "invoice_ts").alias("revenue"),
        ),
        paths[MONTH_PARTS],
        batch_id,
        attempt,
    )
    _write_batch(_report_winbacks(spark, root, batch_id, attempt), paths[WINBACKS], batch_id, attempt)
    cand.unpersist()
    _commit(root, batch_id, attempt)


def _report_winbacks(spark: SparkSession, root: str, batch_id: int, attempt: str) -> DataFrame:
    """All win-backs so far of every customer with purchases in this batch; one
    row without a time for those who have none.

    Two purchases of one month are never more than 30 whole days apart. So only
    each month's first and last purchase matter, and a customer has as many
    rows to go through as active months, however much they buy.
    """
    path = _paths(root)[MONTH_PARTS]
    own = spark.read.parquet(path).filter((F.col("batch_id") == batch_id) & (F.col("attempt") == attempt))
    touched, months = own.select("customer_id").distinct(), own.drop("batch_id", "attempt")
    base = _latest_base(path)
    if base is not None and base[0] >= batch_id:  # a replayed batch that the compacted table holds already
        months = _committed(spark, root, MONTH_PARTS).drop("batch_id")
    elif any(b < batch_id for b in committed_attempts(root)):
        months = months.unionByName(_committed(spark, root, MONTH_PARTS, below=batch_id).drop("batch_id"))
    months = _fold(months.join(touched, "customer_id", "left_semi"), MONTH_PARTS)
    months = months.groupBy("customer_id", "month").agg(
        F.min("first_ts").alias("returned_at"), F.max("last_ts").alias("last_ts"), F.min_by("revenue", "first_ts").alias("revenue")
    )
    before = F.lag("last_ts").over(Window.partitionBy("customer_id").orderBy("month"))
    found = months.withColumn("previous_purchase", before).withColumn(
        "silence_days", F.timestamp_diff("DAY", F.col("previous_purchase"), F.col("returned_at"))
    )
    found = found.filter(F.col("silence_days") > SILENCE_DAYS).drop("month", "last_ts")
    return touched.join(found, "customer_id", "left")


def start_clean_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint: str,
    files_per_batch: int = 50,
    fmt: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the cleaning stream over ``landing_dir``; results go under
    ``root`` and progress (offsets, commits) under ``checkpoint``."""
    reader = spark.readStream.schema(INVOICE_LINES).option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        reader = reader.option("header", True)
    stream = reader.format(fmt).load(landing_dir)
    writer = stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(spark: SparkSession, landing_dir: str, root: str, checkpoint: str, files_per_batch: int = 50) -> None:
    """Process every file landed so far, then stop."""
    q = start_clean_stream(spark, landing_dir, root, checkpoint, files_per_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# --- current state of the kept tables ---------------------------------------------

# How each merge-on-read table folds its parts: grain and per-column merge.
_PART_MERGE = {
    INVOICE_PARTS: (
        ("invoice_no",),
        {"customer_id": F.min, "invoice_ts": F.min, "lines": F.sum, "items": F.sum, "revenue": F.sum, "last_loaded_at": F.max},
    ),
    DAILY_PARTS: (("sale_date", "country", "invoice_no", "customer_id"), {"revenue": F.sum, "lines": F.sum}),
    ACTIVITY_PARTS: (
        ("customer_id", "invoice_no"),
        {"first_ts": F.min, "last_ts": F.max, "revenue": F.sum, "lines": F.sum},
    ),
    # Revenue of the month's first purchase: deliveries that hold the same one add up.
    MONTH_PARTS: (("customer_id", "month", "first_ts"), {"last_ts": F.max, "revenue": F.sum}),
}


def _base_dir(path: str) -> str:
    return path + "_base"


def _latest_base(path: str) -> tuple[int, str] | None:
    """(batch id, folder) of the newest committed compaction of ``path``."""
    base = _base_dir(path)
    done = []
    for name in _names(base):
        if name.startswith("_done_"):
            upto, _, attempt = name[len("_done_"):].partition("__")
            done.append((int(upto), attempt))
    if not done:
        return None
    upto, attempt = max(done)
    return upto, os.path.join(base, f"v={upto}-{attempt}")


def _fold(df: DataFrame, table: str) -> DataFrame:
    keys, merges = _PART_MERGE[table]
    return df.groupBy(*keys).agg(*[fn(c).alias(c) for c, fn in merges.items()])


def _committed(spark: SparkSession, root: str, table: str, below: int | None = None) -> DataFrame:
    """Current rows of a kept table: the newest compacted base (if any) plus
    the committed batch attempts written after it (optionally only those of
    batches before ``below``)."""
    path = _paths(root)[table]
    parts = _read_committed(spark, path, root, below)
    base = _latest_base(path)
    if base is None:
        if parts is None:
            raise RuntimeError(f"no committed batch under {root}")
        return parts.drop("attempt")
    upto, folder = base
    folded = spark.read.parquet(folder)
    if parts is not None:
        folded = folded.unionByName(parts.filter(F.col("batch_id") > upto).drop("batch_id", "attempt"))
    return folded.withColumn("batch_id", F.lit(upto).cast("bigint"))


def compact(spark: SparkSession, root: str) -> None:
    """Fold every committed batch so far into a new base of each
    merge-on-read table, so reads stay proportional to the table, not to
    the number of batches. A base counts only once its marker exists, so a
    compaction that stops half-way changes nothing; nothing is removed."""
    chosen = committed_attempts(root)
    if not chosen:
        return
    upto = max(chosen)
    for table in _PART_MERGE:
        path = _paths(root)[table]
        latest = _latest_base(path)
        if not _exists(path) or (latest is not None and latest[0] >= upto):
            continue
        current = _committed(spark, root, table).filter(F.col("batch_id") <= upto).drop("batch_id")
        attempt = _new_attempt()
        _fold(current, table).write.mode("errorifexists").parquet(os.path.join(_base_dir(path), f"v={upto}-{attempt}"))
        _mark(os.path.join(_base_dir(path), f"_done_{upto}__{attempt}"))


def clean_lines_table(spark: SparkSession, root: str) -> DataFrame:
    return _committed(spark, root, CLEAN).select(*CLEAN_COLUMNS)


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: smallest customer, earliest sale time, lines, items,
    revenue and latest load time, over every batch so far."""
    parts = _committed(spark, root, INVOICE_PARTS)
    return parts.groupBy("invoice_no").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("invoice_ts").alias("invoice_ts"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("items").cast("bigint").alias("items"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date and country: distinct orders and customers, revenue
    and lines; a late line counts on the day of its sale."""
    parts = _committed(spark, root, DAILY_PARTS)
    return parts.groupBy("sale_date", "country").agg(
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: first and last purchase, distinct invoices (an invoice
    spread over several deliveries counts once), revenue and lines."""
    parts = _committed(spark, root, ACTIVITY_PARTS)
    per_invoice = parts.groupBy("customer_id", "invoice_no").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"),
    )
    return per_invoice.groupBy("customer_id").agg(
        F.min("first_ts").alias("first_purchase"),
        F.max("last_ts").alias("last_purchase"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum("revenue").cast("double").alias("monetary"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def winbacks(spark: SparkSession, root: str) -> DataFrame:
    """Purchases that ended a customer's silence of more than 90 whole days,
    by the latest report on each customer."""
    reports = _committed(spark, root, WINBACKS)
    latest = reports.groupBy("customer_id").agg(F.max("batch_id").alias("batch_id"))
    return (
        reports.filter(F.col("returned_at").isNotNull())
        .join(latest, ["customer_id", "batch_id"], "left_semi")
        .select("customer_id", "returned_at", "previous_purchase", "silence_days", F.col("revenue").cast("double").alias("revenue"))
    )
