"""Small hand-worked inputs, made up for these tests: one customer, one
month, no customers, scores in a narrow range, copies in a re-sent file."""

import datetime as dt
import tempfile

import pytest

from basketlens.functions.columns import customer_id_from_text
from basketlens.operators.cleaning import clean_transactions
from basketlens.operators.features import monthly_churn_rate
from basketlens.operators.rfm import approx_rfm_scores
from basketlens.plans import jobs
from basketlens.sources.schemas import INVOICE_LINES
from basketlens.streaming import pipeline


def lines(spark, *rows):
    """Raw lines from (invoice, day of 2024, customer, day loaded)."""
    day = lambda n: dt.datetime(2024, 1, 1, 10) + dt.timedelta(days=n)
    full = [(i, "A1", "cup", 2, str(day(d)), 1.5, c, "France", day(loaded), "f.csv") for i, d, c, loaded in rows]
    names = "invoice stock_code description quantity invoice_date price customer_id country loaded_at source_file".split()
    frame = spark.createDataFrame(full, ", ".join(f"{n} {INVOICE_LINES[n].dataType.simpleString()}" for n in names))
    return frame.select(*INVOICE_LINES.names)


def test_fractional_customer_numbers_are_missing(spark):
    given = ["17", "17.0", " 17.000 ", "17.9999999", "17.0000001", "0017", ".5", "x", "", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(given)], "i int, t string").orderBy("i")
    assert [r[0] for r in found.select(customer_id_from_text("t")).collect()] == [17, 17, 17, None, None, 17, None, None, None, None]


def test_only_later_loads_of_a_sale_are_copies(spark):
    raw = lines(spark, ("1", 0, "7", 0), ("1", 0, "7", 0), ("1", 0, "7", 3), ("1", 0, "8", 3), ("2", 1, "7", 1))
    kept = [(r["invoice_no"], r["customer_id"]) for r in clean_transactions(raw).collect()]
    assert sorted(kept) == [("1", 7), ("1", 7), ("1", 8), ("2", 7)]


def test_monthly_churn_of_one_month_and_its_types(spark):
    month = clean_transactions(lines(spark, ("1", 0, "7", 0), ("2", 9, "8", 9)))
    assert monthly_churn_rate(month).count() == 0
    year = monthly_churn_rate(clean_transactions(lines(spark, ("1", 0, "7", 0), ("2", 150, "8", 150))))
    assert dict(year.dtypes)["snapshot"] == "timestamp_ntz"
    rates = [(r["snapshot"].month, r["known_customers"], r["churned"]) for r in year.orderBy("snapshot").collect()]
    assert rates == [(2, 1, 0), (3, 1, 0), (4, 1, 0), (5, 1, 1)]


@pytest.fixture(scope="module")
def no_customers(spark):
    folder = tempfile.mkdtemp(prefix="no-customers-", dir="/tmp")
    lines(spark, ("1", 0, None, 0), ("C2", 1, "7", 1)).write.parquet(f"{folder}/invoice_lines.parquet")
    return folder


@pytest.mark.parametrize("job", ["churn_features", "monthly_churn_rate", "forward_churn_labels", "rfm_segment_migration", "rfm_scores"])
def test_jobs_without_customers_are_empty(spark, no_customers, job):
    assert getattr(jobs, job)(spark, no_customers).count() == 0


def test_churn_rate_without_customers_is_null(spark, no_customers):
    row = jobs.churn_rate(spark, no_customers).first()
    assert row is not None and row["customers"] == 0 and row["churned_pct"] is None


def test_one_customer_scores_one(spark):
    one = spark.createDataFrame([(7, 3, 2, 10.0)], "customer_id long, recency long, frequency long, monetary double")
    row = approx_rfm_scores(one).first()
    assert (row["recency_score"], row["frequency_score"], row["monetary_score"]) == (1, 1, 1)


def test_stream_drops_copies_under_a_uri(spark):
    root = "file:" + tempfile.mkdtemp(prefix="stream-", dir="/tmp") + "/out"
    pipeline.process_batch(lines(spark, ("1", 0, "7", 0), ("2", 1, "8", 1)), 0, root)
    pipeline.process_batch(lines(spark, ("1", 0, "7", 5), ("3", 2, "8", 5)), 1, root)
    assert sorted(r["invoice_no"] for r in pipeline.clean_lines_table(spark, root).collect()) == ["1", "2", "3"]
    pipeline.compact(spark, root)
    assert pipeline.invoice_totals(spark, root).count() == 3
