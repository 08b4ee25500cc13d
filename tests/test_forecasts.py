"""Forecasts, reminders, reach and returns, against plain pandas."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from basketlens.plans import jobs
from basketlens.sources.schemas import INVOICE_LINES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def clean(spark, base):
    return jobs.clean_lines(spark, base).toPandas()


def test_reminders(spark, base, clean):
    today = (clean.invoice_ts.max() + dt.timedelta(days=1)).date()
    goods = clean[clean.stock_code.str.match("[0-9]")].assign(day=clean.invoice_ts.dt.date)
    want = set()
    for (customer, code), days in goods.groupby(["customer_id", "stock_code"]).day:
        days = sorted(set(days))
        if len(days) >= 3:
            usual = (days[-1] - days[0]).days // (len(days) - 1)
            due = days[-1] + dt.timedelta(days=usual)
            if today <= due < today + dt.timedelta(days=30):
                want.add((customer, code, len(days), days[-1], usual, due))
    got = [tuple(r) for r in jobs.repurchase_reminders(spark, base).collect()]
    assert set(got) == want and len(got) == len(want) > 0


def test_reach_from_monthly_summaries(spark, base, clean, tmp_path):
    months = clean.invoice_ts.dt.year * 12 + clean.invoice_ts.dt.month
    got = jobs.reach_by_span(spark, base, str(tmp_path)).collect()
    n = months.max() - months.min() + 1
    assert len({(r.from_month, r.to_month) for r in got}) == len(got) == n * (n + 1) // 2
    for r in got:
        exact = clean[months.between(*(d.year * 12 + d.month for d in (r.from_month, r.to_month)))].customer_id.nunique()
        assert abs(r.customers - exact) <= max(2, 0.05 * exact)
    assert spark.read.parquet(str(tmp_path / "monthly_reach")).count() == n


def test_scores_after_returns(spark, base, clean):
    matches = jobs.cancellation_matches(spark, base).toPandas().dropna(subset="sale_invoice")
    back = matches.groupby(["sale_invoice", "customer_id", "stock_code"])[["cancelled_quantity", "cancelled_value"]].sum()
    ref = clean.invoice_ts.max() + dt.timedelta(days=1)
    want = {}
    for key, lines in clean.groupby(["invoice_no", "customer_id", "stock_code"]):
        quantity, value = back.loc[key] if key in back.index else (0, 0)
        if lines.quantity.sum() > quantity:
            last, invoices, spent = want.get(key[1], (dt.datetime.min, set(), 0))
            want[key[1]] = (max(last, lines.invoice_ts.max()), invoices | {key[0]}, spent + max(0, lines.revenue.sum() - value))
    got = {r.customer_id: r for r in jobs.rfm_after_returns(spark, base).collect()}
    assert got.keys() == want.keys()
    for customer, (last, invoices, spent) in want.items():
        assert (got[customer].recency, got[customer].frequency) == ((ref - last).days, len(invoices))
        assert got[customer].monetary == pytest.approx(spent, abs=1e-4)
    assert len(matches) and sum(r.monetary for r in got.values()) < clean.revenue.sum()


def test_density_counts_every_customer(spark, base):
    def cell(x):
        if x is None or not math.isfinite(x):
            return None
        whole = str(abs(int(x)))
        return int(math.copysign(1, x)) * int(whole[0] + "0" * (len(whole) - 1))

    mart = jobs.mart_table(spark, base).collect()
    want = {}
    for r in mart:
        for chart in ("recency", "frequency"):
            key = (chart, r.segment_label, cell(r[chart]), cell(r.monetary))
            want[key] = want.get(key, 0) + 1
    assert {tuple(r)[:4]: r.customers for r in jobs.landscape_density(spark, base).collect()} == want


def test_reasons_add_up_to_the_forecast(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    reasons = jobs.churn_reasons(spark, base).toPandas()
    each = reasons.groupby("customer_id")
    assert (each.position.apply(sorted).map(tuple) == tuple(range(1, 19))).all() and (each.log_odds.nunique() == 1).all()
    ordered = reasons.sort_values(["customer_id", "position"]).groupby("customer_id").contribution
    assert (ordered.diff().dropna() <= 0).all()
    rest = each.log_odds.first() - each.contribution.sum()
    assert np.allclose(rest, rest.iloc[0])
    forecast = jobs.churn_forecast(spark, base).toPandas()
    now = forecast[forecast.snapshot == forecast.snapshot.max()].set_index("customer_id").probability
    assert np.allclose(1 / (1 + np.exp(-each.log_odds.first())), now.loc[each.log_odds.first().index])


def test_spend_forecast_finds_the_big_spenders(spark, data_dir, tmp_path):
    out = jobs.spend_forecast(spark, os.path.join(data_dir, "sf0.01"), str(tmp_path)).toPandas()
    past = out[out.snapshot == out.snapshot.min()].sort_values("forecast", ascending=False)
    assert len(past) >= 500 and past.spend[: len(past) // 10].sum() >= past.spend.sum() / 2
    assert (out.forecast >= 0).all() and np.isfinite(out.forecast).all() and out[out.snapshot > out.snapshot.min()].spend.isna().all()
    quality = spark.read.parquet(str(tmp_path / "backtest")).first()
    assert quality.mean_absolute_error == pytest.approx((past.forecast - past.spend).abs().mean())


def test_spend_forecast_goes_through_the_raw_lines_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs.cleaning, "latest_clean_sale", None)  # would read them again
    line = {"stock_code": "10", "description": "MUG", "quantity": 2, "price": 1.5, "country": "France", "source_file": "a.csv"}
    sales = [("1", "7", "2024-05-01 10:00:00"), ("2", "8", "2024-05-03 12:30:00"), ("C3", "8", "2024-05-09 09:00:00")]
    rows = [{**line, "invoice": i, "customer_id": c, "invoice_date": at, "loaded_at": dt.datetime(2024, 5, 10)} for i, c, at in sales]
    lines = spark.createDataFrame([tuple(r[f] for f in INVOICE_LINES.fieldNames()) for r in rows], INVOICE_LINES)
    lines.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    got = jobs.spend_forecast(spark, str(tmp_path), str(tmp_path / "out")).collect()
    # Nobody had bought two periods ago, so there is nothing to learn from.
    assert {tuple(r) for r in got} == {(dt.datetime(2024, 5, 4, 12, 30), c, None, None) for c in (7, 8)}
