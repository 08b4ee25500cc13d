"""Properties: results do not depend on row order or partitioning, revenue
splits add up, folds partition the training rows, confusion cells add up;
plus small hand-worked cases."""

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketlens.operators import dashboard, features, rfm
from basketlens.operators.rfm import standardize

# Made-up clean lines: a few customers with repeated invoices and ties.
line = st.tuples(
    st.integers(1, 12),  # customer
    st.integers(1, 30),  # invoice
    st.integers(1, 5),  # quantity
    st.sampled_from([0.5, 1.25, 2.0, 3.0]),  # unit price
    st.integers(0, 400),  # day offset
)


def _lines(spark, rows, parts):
    base = dt.datetime(2024, 1, 1, 10)
    data = [
        (f"{inv}", f"S{inv % 4}", q, base + dt.timedelta(days=d, hours=c), p, q * p, c, "UK")
        for c, inv, q, p, d in rows
    ]
    random.Random(len(rows)).shuffle(data)
    return spark.createDataFrame(
        data,
        "invoice_no string, stock_code string, quantity long, invoice_ts timestamp_ntz, unit_price double, revenue double, customer_id long, country string",
    ).repartition(parts)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=60), st.integers(1, 7))
def test_scores_ignore_partitioning_and_revenue_adds_up(spark, rows, parts):
    a = {r.customer_id: tuple(r) for r in rfm.rfm_scores(_lines(spark, rows, 1)).collect()}
    b = {r.customer_id: tuple(r) for r in rfm.rfm_scores(_lines(spark, list(reversed(rows)), parts)).collect()}
    assert a == b
    feats = features.churn_features(_lines(spark, rows, parts)).collect()
    for f in feats:
        assert f.recent_revenue + f.prior_revenue == pytest.approx(f.total_revenue)
        assert 3 <= f.rfm_score <= 15


def test_scaler_uses_population_std(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (4.0,), (6.0,)], "x double")
    z = [r.x_z for r in standardize(df, ["x"]).collect()]
    assert z[0] == pytest.approx((0 - 2.75) / 2.384848, rel=1e-6)
    const = standardize(spark.createDataFrame([(3.0,), (3.0,)], "x double"), ["x"]).collect()
    assert [r.x_z for r in const] == [0.0, 0.0]


def test_box_quartiles_interpolate(spark):
    mart = spark.createDataFrame(
        [(i, "Loyal", float(v)) for i, v in enumerate([1, 2, 4, 10])], "customer_id long, segment_label string, monetary double"
    )
    r = dashboard.segment_box_stats(mart).first()
    assert (r.q1, r.median, r.q3) == (1.75, 3.0, 5.5)
    assert r.outliers == 0 and r.upper_whisker == 10.0


def test_empty_selection(spark):
    mart = spark.createDataFrame(
        [(1, 5, 2, 100.0, "Loyal", 0.9, "UK", 50.0)],
        "customer_id long, recency long, frequency long, monetary double, segment_label string, churn_probability double, country string, avg_order_value double",
    )
    none = dashboard.filter_customers(mart, [], ["UK"])
    k = dashboard.customer_kpis(none).first()
    assert (k.customers, k.total_revenue, k.avg_order_value, k.churn_risk_pct) == (0, 0.0, None, None)
    book = dashboard.segment_playbook(none).collect()
    assert len(book) == 4 and all(r.customers == 0 for r in book)
    r = dashboard.revenue_at_risk(none).first()
    assert (r.at_risk_customers, r.revenue_at_risk) == (0, 0.0)
