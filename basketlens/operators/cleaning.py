"""Cleaning of landed invoice lines.

Rules, in the order a rejected line is attributed to them:

1. ``redelivered``: a copy from a re-sent file. Among rows equal in the
   eight sale columns, only those with the group's earliest ``loaded_at``
   count; exact repeats sharing that ``loaded_at`` all stay.
2. ``missing_customer``: customer text null, blank, or not a whole number.
3. ``cancelled``: invoice number starting with upper-case ``C``.
4. ``non_positive_quantity``: quantity <= 0.
5. ``bad_price``: price null, NaN or <= 0.

The re-delivery rule needs each sale's earliest load time. It is taken
from an aggregate keyed by the sale itself, with partial aggregation, so
neither a hot customer, country or file nor a sale repeated many times
concentrates in one task; only lines of invoices loaded more than once are
joined to it. The other rules are plain filters applied first, so only
candidate lines take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    MONEY,
    customer_id_from_float,
    customer_id_from_text,
    parse_invoice_ts,
    safe_divide,
)
from basketlens.session import written
from basketlens.sources.schemas import SALE_COLUMNS

REJECT_REASONS = ("redelivered", "missing_customer", "cancelled", "non_positive_quantity", "bad_price")

CLEAN_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "revenue",
    "customer_id",
    "country",
    "loaded_at",
    "source_file",
)


# --- rule predicates (shared by cleaning, the quarantine table and streaming) -----


def is_cancelled(invoice: str = "invoice", prefix: str = "C") -> F.Column:
    """Invoice number starts with the upper-case cancellation prefix; a
    missing invoice number is not a cancellation."""
    return F.coalesce(F.col(invoice).startswith(prefix), F.lit(False))


def is_non_positive(quantity: str = "quantity") -> F.Column:
    """Quantity <= 0 (a missing quantity fails too)."""
    return F.coalesce(F.col(quantity) <= 0, F.lit(True))


def has_bad_price(price: str = "price") -> F.Column:
    """Price missing, NaN or <= 0 (NaN compares above every number in Spark,
    so it is tested explicitly)."""
    p = F.col(price)
    return p.isNull() | F.isnan(p) | (p <= 0)


# --- single-step operators ----------------------------------------------------------


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Rename whichever accepted header aliases are present to the raw
    column names (other columns pass through)."""
    from basketlens.sources.schemas import HEADER_ALIASES

    renames = {c: HEADER_ALIASES[c] for c in raw.columns if c in HEADER_ALIASES and HEADER_ALIASES[c] not in raw.columns}
    return raw.withColumnsRenamed(renames) if renames else raw


def drop_anonymous(raw: DataFrame, column: str = "customer_id") -> DataFrame:
    """Drop lines without a customer and read the customer number."""
    return raw.withColumn(column, customer_id_from_text(column)).filter(F.col(column).isNotNull())


def drop_cancellations(raw: DataFrame, invoice: str = "invoice", prefix: str = "C") -> DataFrame:
    """Drop invoices starting with the upper-case prefix; the original sale
    is not netted off."""
    return raw.filter(~is_cancelled(invoice, prefix))


def keep_positive_lines(raw: DataFrame, quantity: str = "quantity", price: str = "price") -> DataFrame:
    """Keep lines with quantity > 0 and a price that is present and > 0."""
    return raw.filter(~is_non_positive(quantity) & ~has_bad_price(price))


def parse_invoice_time(raw: DataFrame, column: str = "invoice_date", out: str = "invoice_ts") -> DataFrame:
    """Add the naive sale time; text in neither format stops the job."""
    return raw.withColumn(out, parse_invoice_ts(column))


def line_revenue(lines: DataFrame, quantity: str = "quantity", price: str = "unit_price", out: str = "revenue") -> DataFrame:
    """Quantity times unit price."""
    return lines.withColumn(out, F.col(quantity) * F.col(price))


def flag_redelivered(raw: DataFrame, out: str = "redelivered") -> DataFrame:
    """Mark rows that repeat a sale first loaded earlier (a re-sent file).

    Copies share their invoice, and few invoices are ever loaded more than
    once. Those are found first, from two columns. Their lines are set aside
    and joined to each sale's earliest load; all other lines pass as they are,
    so what is shuffled follows the lines sent again, not all lines. Sums and
    joins alone are used, so no task holds a whole group of copies.
    """
    loads = (F.min("loaded_at").alias("_first_load"), F.max("loaded_at").alias("_last_load"))
    again = F.col("_first_load") < F.col("_last_load")
    invoices = sent_to_tasks(written(raw.groupBy("invoice").agg(*loads).filter(again).select("invoice")))
    aside, others = split_by_invoice(raw, invoices)
    aside = written(aside)
    sales = aside.groupBy(*SALE_COLUMNS).agg(*loads).filter(again)
    resent = written(sales.select(*[F.col(c).alias(f"_sale_{c}") for c in SALE_COLUMNS], "_first_load"))
    cond = None
    for c in SALE_COLUMNS:
        term = F.col(c).eqNullSafe(F.col(f"_sale_{c}"))
        cond = term if cond is None else cond & term
    flag = F.coalesce(F.col("loaded_at") > F.col("_first_load"), F.lit(False))
    flagged = aside.join(resent, cond, "left").select(*raw.columns, flag.alias(out))
    return others.withColumn(out, F.lit(False)).unionByName(flagged)


def sent_to_tasks(invoices: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Have a stored list of invoices sent to all tasks when it is joined, so that
    lines aren't shuffled for it. A million take some 100 MB. A longer list is left
    to Spark, whatever limit the session sets for such joins."""
    return F.broadcast(invoices) if invoices.count() <= most else invoices


def split_by_invoice(lines: DataFrame, invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of some invoices (a column ``invoice``; null is one, too) and
    all other lines."""
    listed = invoices.select(F.col("invoice").alias("_listed"))
    same = F.col("invoice").eqNullSafe(F.col("_listed"))
    return lines.join(listed, same, "left_semi"), lines.join(listed, same, "left_anti")


def _rule_flags(df: DataFrame, invoice_col: str, price_col: str, customer: F.Column) -> DataFrame:
    return df.withColumns(
        {
            "_customer": customer,
            "missing_customer": customer.isNull(),
            "cancelled": is_cancelled(invoice_col),
            "non_positive_quantity": is_non_positive("quantity"),
            "bad_price": has_bad_price(price_col),
        }
    )


def _keep(df: DataFrame) -> F.Column:
    return ~(F.col("missing_customer") | F.col("cancelled") | F.col("non_positive_quantity") | F.col("bad_price"))


def _clean_projection(df: DataFrame, invoice_col: str, price_col: str, with_load: bool) -> DataFrame:
    cols = [
        F.col(invoice_col).alias("invoice_no"),
        F.col("stock_code"),
        F.col("description"),
        F.col("quantity").cast("bigint").alias("quantity"),
        parse_invoice_ts("invoice_date").alias("invoice_ts"),
        F.col(price_col).alias("unit_price"),
        (F.col("quantity") * F.col(price_col)).alias("revenue"),
        F.col("_customer").alias("customer_id"),
        F.col("country"),
    ]
    if with_load:
        cols += [F.col("loaded_at"), F.col("source_file")]
    else:
        cols += [F.lit(None).cast("timestamp_ntz").alias("loaded_at"), F.lit(None).cast("string").alias("source_file")]
    return df.select(*cols)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Typed clean sale lines with line revenue.

    Drops re-delivered copies, anonymous lines, cancellations and lines
    with a non-positive quantity or a missing, NaN or non-positive price.
    ``invoice_ts`` parses either accepted text format; text in neither stops
    the job.
    """
    flagged = _rule_flags(raw, "invoice", "price", customer_id_from_text("customer_id"))
    kept = flagged.filter(_keep(flagged))
    kept = flag_redelivered(kept).filter(~F.col("redelivered"))
    return _clean_projection(kept, "invoice", "price", with_load=True)


def clean_legacy_lines(legacy: DataFrame) -> DataFrame:
    """Legacy export lines under the same drop rules and time parsing; the
    customer is a float whose whole values name the customer."""
    flagged = _rule_flags(legacy, "invoice_no", "unit_price", customer_id_from_float("customer_id"))
    return _clean_projection(flagged.filter(_keep(flagged)), "invoice_no", "unit_price", with_load=False)


def combine_with_legacy(current_clean: DataFrame, legacy_clean: DataFrame) -> DataFrame:
    """Stack legacy and current clean lines, tagged by ``source``. Lines of
    overlapping days are neither matched nor removed."""
    return current_clean.withColumn("source", F.lit("current")).unionByName(
        legacy_clean.withColumn("source", F.lit("legacy"))
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every raw line that cleaning drops, with all rule flags and
    ``reason`` = the first rule it fails (the quarantine table)."""
    flagged = flag_redelivered(_rule_flags(raw, "invoice", "price", customer_id_from_text("customer_id")))
    reason = F.when(F.col("redelivered"), F.lit("redelivered"))
    for r in REJECT_REASONS[1:]:
        reason = reason.when(F.col(r), F.lit(r))
    return flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("_customer")


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Rejected lines per rule: ``rejected_rows`` (rule is the first failed)
    and ``failing_rows`` (rule fails, whatever else does)."""
    q = rejected_lines(raw)
    # One global aggregate over the quarantined rows, then a five-row unpivot.
    aggs = []
    for r in REJECT_REASONS:
        aggs.append(F.count_if(F.col("reason") == r).alias(f"rej_{r}"))
        aggs.append(F.count_if(F.col(r)).alias(f"fail_{r}"))
    totals = q.agg(*aggs)
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(r).alias("reason"),
                        F.col(f"rej_{r}").alias("rejected_rows"),
                        F.col(f"fail_{r}").alias("failing_rows"),
                    )
                    for r in REJECT_REASONS
                ]
            )
        ).alias("s")
    ).select("s.*")
    return stacked.filter(F.col("failing_rows") > 0)


def customer_returns(raw: DataFrame) -> DataFrame:
    """Per customer: clean sale lines, cancellation lines, the share of
    lines that are cancellations, and the value cancelled against the value
    sold (|quantity| x price; lines without a usable price add no value).

    Re-delivered copies and anonymous lines are left out first; a
    cancellation counts whatever its quantity sign. Customers who have only
    other lines (a free sample, say) have no rate.
    """
    flagged = flag_redelivered(_rule_flags(raw, "invoice", "price", customer_id_from_text("customer_id")))
    base = flagged.filter(~F.col("redelivered") & ~F.col("missing_customer"))
    value = F.abs(F.col("quantity")).cast("decimal(20,0)") * F.col("price").cast(MONEY)
    sale = ~F.col("cancelled") & ~F.col("non_positive_quantity") & ~F.col("bad_price")
    returned = F.col("cancelled")
    agg = base.groupBy(F.col("_customer").alias("customer_id")).agg(
        F.count_if(sale).alias("sale_lines"),
        F.count_if(returned).alias("cancelled_lines"),
        F.sum(F.when(sale, value)).alias("_sold"),
        F.sum(F.when(returned & ~F.col("bad_price"), value)).alias("_returned"),
    )
    sold = F.coalesce(F.col("_sold"), F.lit(0)).cast("double")
    back = F.coalesce(F.col("_returned"), F.lit(0)).cast("double")
    return agg.select(
        "customer_id",
        F.col("sale_lines").cast("bigint").alias("sale_lines"),
        F.col("cancelled_lines").cast("bigint").alias("cancelled_lines"),
        safe_divide("cancelled_lines", F.col("sale_lines") + F.col("cancelled_lines")).alias("return_rate"),
        sold.alias("sold_value"),
        back.alias("returned_value"),
        F.when(sold > 0, back / sold).alias("returned_value_share"),
    )


def latest_clean_sale(raw: DataFrame):
    """Latest sale time among lines that pass the customer, cancellation,
    quantity and price rules. A re-delivered copy carries the same sale
    columns as the earlier row it repeats, which passes the same rules, so
    this equals the latest clean sale time without the re-delivery window:
    one filtered scan and a partial max, no shuffle. One scalar is
    collected."""
    flagged = _rule_flags(raw, "invoice", "price", customer_id_from_text("customer_id"))
    row = flagged.filter(_keep(flagged)).agg(F.max(parse_invoice_ts("invoice_date")).alias("m")).first()
    return row["m"] if row else None


def reference_frame_of_raw(raw: DataFrame, trend_days: int = 90) -> DataFrame:
    """One row: ``reference_ts`` = latest clean sale plus one day and
    ``trend_cutoff`` = that minus ``trend_days`` days, from a filtered scan
    of the raw lines (see ``latest_clean_sale``); a global aggregate with
    no shuffle of the lines."""
    flagged = _rule_flags(raw, "invoice", "price", customer_id_from_text("customer_id"))
    ref = F.max(parse_invoice_ts("invoice_date")) + F.make_dt_interval(F.lit(1))
    return (
        flagged.filter(_keep(flagged))
        .agg(ref.alias("reference_ts"))
        .select("reference_ts", (F.col("reference_ts") - F.make_dt_interval(F.lit(trend_days))).alias("trend_cutoff"))
    )


def latest_countries(raw: DataFrame) -> DataFrame:
    """Per customer, the country of its latest clean line that has one
    (equal times resolved by the greatest name). A maximum cannot be moved
    by re-delivered copies, which repeat rows that pass the same rules, so
    the rule filters suffice and no re-delivery shuffle is needed."""
    flagged = _rule_flags(raw, "invoice", "price", customer_id_from_text("customer_id"))
    kept = flagged.filter(_keep(flagged) & F.col("country").isNotNull())
    return kept.groupBy(F.col("_customer").alias("customer_id")).agg(
        F.max_by("country", F.struct(parse_invoice_ts("invoice_date"), F.col("country"))).alias("country")
    )


def raw_profile(raw: DataFrame) -> DataFrame:
    """Rows, columns and rows missing a customer (null or blank text)."""
    n_cols = len(raw.columns)
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.lit(n_cols).cast("int").alias("column_count"),
        F.count_if(F.col("customer_id").isNull() | (F.trim(F.col("customer_id")) == "")).alias("missing_customer"),
    )


def clean_profile(clean: DataFrame) -> DataFrame:
    """Rows, distinct customers and first / last sale date of clean lines."""
    return clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.to_date(F.min("invoice_ts")).alias("first_date"),
        F.to_date(F.max("invoice_ts")).alias("last_date"),
    )


def load_audit(raw: DataFrame, late_hours: int = 72) -> DataFrame:
    """Per landed file: rows, re-delivered copies, late rows, span of sale
    times and distinct customers."""
    flagged = flag_redelivered(raw).withColumns(
        {
            "_ts": parse_invoice_ts("invoice_date"),
            "_customer": customer_id_from_text("customer_id"),
        }
    )
    late = F.timestamp_diff("SECOND", F.col("_ts"), F.col("loaded_at")) > late_hours * 3600
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("redelivered")).alias("redelivered_rows"),
        F.count_if(late).alias("late_rows"),
        F.min("_ts").alias("first_sale"),
        F.max("_ts").alias("last_sale"),
        F.count_distinct("_customer").alias("customers"),
    )


def country_reach(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per country: exact lines and revenue, approximate distinct customers
    and invoices (HyperLogLog++, no exact distinct shuffle). A relative
    standard deviation of 1% keeps a 5% error bound five deviations away,
    for 16 KB of registers per country."""
    exact_revenue = F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("unit_price").cast(MONEY))
    return clean.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_revenue.cast("double").alias("revenue"),
        F.approx_count_distinct("customer_id", relative_error).alias("customers"),
        F.approx_count_distinct("invoice_no", relative_error).alias("invoices"),
    )


__all__ = [
    "CLEAN_COLUMNS",
    "drop_anonymous",
    "drop_cancellations",
    "has_bad_price",
    "is_cancelled",
    "is_non_positive",
    "keep_positive_lines",
    "line_revenue",
    "normalize_columns",
    "parse_invoice_time",
    "REJECT_REASONS",
    "clean_legacy_lines",
    "clean_profile",
    "clean_transactions",
    "cleaning_rejects",
    "combine_with_legacy",
    "country_reach",
    "flag_redelivered",
    "load_audit",
    "raw_profile",
    "rejected_lines",
]
