"""Each cleaning step on its own, on made-up rows that hit every rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens.operators import cleaning
from basketlens.operators.features import churn_label, revenue_period, weekend_flag
from basketlens.sources.schemas import INVOICE_LINES
from basketlens.streaming.pipeline import _unseen

ROWS = [
    # invoice, quantity, price, customer text, loaded_at
    ("1", 2, 1.5, "10.0", dt.datetime(2024, 1, 1)),
    ("C2", 1, 1.0, "10", dt.datetime(2024, 1, 1)),
    ("c3", 1, 1.0, "11", dt.datetime(2024, 1, 1)),
    (None, 1, 1.0, "12", dt.datetime(2024, 1, 1)),
    ("4", 0, 1.0, "13", dt.datetime(2024, 1, 1)),
    ("5", 1, float("nan"), "14", dt.datetime(2024, 1, 1)),
    ("6", 1, 0.0, "15", dt.datetime(2024, 1, 1)),
    ("7", 1, None, "16", dt.datetime(2024, 1, 1)),
    ("8", 1, 2.0, " ", dt.datetime(2024, 1, 1)),
    ("9", 1, 2.0, "17.5", dt.datetime(2024, 1, 1)),
]


def _raw(spark):
    return spark.createDataFrame(ROWS, "invoice string, quantity long, price double, customer_id string, loaded_at timestamp_ntz")


def test_single_steps(spark):
    raw = _raw(spark)
    assert sorted(r.customer_id for r in cleaning.drop_anonymous(raw).collect()) == [10, 10, 11, 12, 13, 14, 15, 16]
    kept = {r.invoice for r in cleaning.drop_cancellations(raw).collect()}
    assert "C2" not in kept and "c3" in kept and None in kept
    pos = {r.invoice for r in cleaning.keep_positive_lines(raw).collect()}
    assert pos == {"1", "C2", "c3", None, "8", "9"}
    rev = cleaning.line_revenue(raw.withColumnRenamed("price", "unit_price")).filter(F.col("invoice") == "1").first()
    assert rev.revenue == 3.0


def test_header_aliases(spark):
    df = spark.createDataFrame([("1", "A", 1.0)], "InvoiceNo string, StockCode string, UnitPrice double")
    assert cleaning.normalize_columns(df).columns == ["invoice", "stock_code", "price"]


def test_feature_steps(spark):
    lines = spark.createDataFrame(
        [(dt.datetime(2024, 1, 6, 10),), (dt.datetime(2024, 3, 31, 12),), (dt.datetime(2024, 3, 31, 11, 59),)], "invoice_ts timestamp_ntz"
    )
    ref = dt.datetime(2024, 6, 29, 12)
    periods = [r.period for r in revenue_period(lines, ref).orderBy("invoice_ts").collect()]
    assert periods == ["prior", "prior", "recent"]
    assert [r.is_weekend for r in weekend_flag(lines).orderBy("invoice_ts").collect()] == [True, True, True]
    labels = churn_label(spark.createDataFrame([(90,), (91,)], "recency_days long")).collect()
    assert [r.is_churned for r in labels] == [0, 1]


def _sale_lines(spark, rows):
    """Made-up lines of (invoice, quantity, customer text, load day)."""
    lines = [(i, "A", "mug", q, "2024-01-01 10:00:00", 2.5, c, "France", dt.datetime(2024, 1, day), "f.csv") for i, q, c, day in rows]
    return spark.createDataFrame(lines, INVOICE_LINES)


def test_customers_without_sales_or_cancellations_have_no_return_rate(spark):
    found = cleaning.customer_returns(_sale_lines(spark, [("1", 2, "10", 1), ("C2", -1, "10", 1), ("3", 0, "11", 1)])).collect()
    assert {r.customer_id: (r.sale_lines, r.cancelled_lines, r.return_rate) for r in found} == {10: (1, 1, 0.5), 11: (0, 0, None)}


def _resent_invoice(spark, lines=3_000):
    """Made-up lines, and one invoice of them with many different lines that
    was loaded on two days."""
    once = [(str(i), 1, "10", 1) for i in range(100, 200)]
    first = [("1", q, "10", 1) for q in range(1, lines + 1)]
    return _sale_lines(spark, once + first), _sale_lines(spark, [(*r[:3], 2) for r in first])


@pytest.fixture
def small_broadcasts(spark):
    """Joins send only tiny tables to all tasks, as if the others were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4000")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_lines_sent_again_are_shuffled(spark, small_broadcasts):
    first, second = _resent_invoice(spark)
    flagged = cleaning.flag_redelivered(first.union(second))
    assert "BroadcastHashJoin" in flagged._jdf.queryExecution().executedPlan().toString()
    assert flagged.count() == 6_100
    again = flagged.filter("redelivered").select("invoice", "loaded_at").distinct().collect()
    assert again == [("1", dt.datetime(2024, 1, 2))] and flagged.filter("redelivered").count() == 3_000


def test_many_invoices_sent_again_do_not_shuffle_all_lines(spark, small_broadcasts):
    """The list of such invoices is over the session's limit for broadcasts."""
    lines = [(str(i), 1, "10", day) for i in range(5_000) for day in (1, 2)] + [("x", 1, "10", 1)]
    flagged = cleaning.flag_redelivered(_sale_lines(spark, lines))
    others = flagged.filter(~F.col("redelivered"))._jdf.queryExecution().optimizedPlan().toString()
    assert others.count("strategy=broadcast") == 1  # lines of other invoices; those sent again are stored apart
    assert flagged.groupBy("redelivered").count().orderBy("redelivered").collect() == [(False, 5_001), (True, 5_000)]


def test_stream_compares_only_lines_of_known_invoices(spark, small_broadcasts):
    first, second = (lines.withColumn("sale_day", F.lit("2024-01-01")) for lines in _resent_invoice(spark))
    fresh = _sale_lines(spark, [("2", 1, "10", 2), ("1", 1, "11", 2)]).withColumn("sale_day", F.lit("2024-01-01"))
    kept = _unseen(second.union(fresh), first.withColumnRenamed("loaded_at", "first_loaded_at").drop("source_file"))
    assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.invoice, r.customer_id) for r in kept.collect()) == [("1", "11"), ("2", "10")]


def test_hot_group_of_copies(spark):
    """One sale repeated thousands of times at two load times (made-up
    rows), with nulls and NaN in the sale columns: only the earliest load's
    rows stay, exact repeats included, and no window holds the group."""
    import pandas as pd

    t1, t2 = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 3, 9)
    hot = ("100", "A1", None, 2, "2024-01-01 07:00:00", 1.5, "42", "UK")
    rows = [hot + (t1, "f1")] * 3000 + [hot + (t2, "f1")] * 2000
    rows += [("101", "B2", "Plate", 1, "1/2/2024 9:00", float("nan"), "43.0", None, t1, "f1")] * 3
    rows += [("101", "B2", "Plate", 1, "1/2/2024 9:00", float("nan"), "43.0", None, t2, "f1")]
    rows += [(str(200 + i), "C3", "Lamp", 1, "2024-01-02 10:00:00", 2.0, "44", "FR", t1, "f1") for i in range(50)]
    schema = (
        "invoice string, stock_code string, description string, quantity long, invoice_date string, "
        "price double, customer_id string, country string, loaded_at timestamp_ntz, source_file string"
    )
    raw = spark.createDataFrame(rows, schema).repartition(7)
    flagged = cleaning.flag_redelivered(raw)
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    got = flagged.groupBy("invoice", "redelivered").count().collect()
    pdf = pd.DataFrame(rows, columns=[f.split()[0] for f in schema.split(", ")])
    keys = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country"]
    first = pdf.fillna({"description": "<null>", "country": "<null>", "price": -1.0}).groupby(
        [k for k in keys], dropna=False
    )["loaded_at"].transform("min")
    pdf["redelivered"] = pdf["loaded_at"] > first
    expected = pdf.groupby(["invoice", "redelivered"]).size().to_dict()
    assert {(r.invoice, r.redelivered): r["count"] for r in got} == expected
    assert cleaning.clean_transactions(raw).filter(F.col("invoice_no") == "100").count() == 3000
