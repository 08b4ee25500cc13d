"""Jobs over customers' histories and baskets, against plain pandas loops."""

import datetime as dt
import os
from collections import Counter
from itertools import permutations

import pandas as pd
import pytest
from basketlens.operators.baskets import cancellation_matches
from basketlens.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def clean(spark, base):
    return jobs.clean_lines(spark, base).toPandas()


def test_comebacks(spark, base, clean):
    ref = clean.invoice_ts.max() + dt.timedelta(days=1)
    gaps = []
    for _, own in clean.groupby("customer_id"):
        times = sorted(set(own.invoice_ts))
        gaps += [((b - a).days, True) for a, b in zip(times, times[1:])] + [((ref - times[-1]).days, False)]
    got = {r.silence_days: r for r in jobs.comeback_rates(spark, base).collect()}
    assert sorted(got) == list(range(30, 361, 30))
    for days, row in got.items():
        silences = [ended for length, ended in gaps if length > days]
        assert (row.silences, row.comebacks) == (len(silences), sum(silences))
        assert row.comeback_pct == (pytest.approx(100 * sum(silences) / len(silences)) if silences else None)


def test_retention(spark, base):
    lines = jobs.ingest_legacy_export(spark, base).toPandas()
    lines["month"] = lines.invoice_ts.dt.year * 12 + lines.invoice_ts.dt.month
    lines["cohort"] = lines.groupby("customer_id").month.transform("min")
    rows = jobs.cohort_retention(spark, base).collect()
    assert len(rows) == sum(lines.month.max() - c + 1 for c in set(lines.cohort))
    for r in rows:
        cohort = lines[lines.cohort == r.cohort.year * 12 + r.cohort.month]
        own = cohort[cohort.month == cohort.cohort + r.month_number]
        assert (r.cohort_customers, r.active_customers) == (cohort.customer_id.nunique(), own.customer_id.nunique())
        assert r.revenue == pytest.approx(own.revenue.sum())
        assert r.retained_pct == pytest.approx(100 * r.active_customers / r.cohort_customers)


def test_pairs_and_offers(spark, base, clean):
    goods = clean[clean.stock_code.str.match("[0-9]")]
    baskets = [set(x) for _, x in goods.groupby("invoice_no").stock_code]
    single = Counter(c for b in baskets for c in b)
    enough = {c for c, n in single.items() if n * 100 >= len(baskets)}
    both = Counter(p for b in baskets for p in permutations(b & enough, 2))
    want = {p: (n, n / single[p[0]], n / single[p[0]] / (single[p[1]] / len(baskets))) for p, n in both.items() if n * 100 >= len(baskets)}
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.bought_together(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(got[p] == pytest.approx(want[p]) for p in want)

    mart = jobs.mart_table(spark, base).toPandas()
    bought = clean[clean.customer_id.isin(mart.customer_id[mart.segment_label == "Loyal"])].groupby("customer_id").stock_code.agg(set)
    offers = {}
    for customer, codes in bought.items():
        best = {}
        for (a, b), (_, confidence, _) in got.items():
            if a in codes and b not in codes:
                best[b] = min(best.get(b, (0, "")), (-confidence, a))
        for i, (b, (minus, a)) in enumerate(sorted(best.items(), key=lambda x: (x[1][0], x[0]))[:5], 1):
            offers[int(customer), i] = (b, a, -minus)
    assert {(r[0], r[1]): tuple(r[2:]) for r in jobs.cross_sell_offers(spark, base).collect()} == offers


def test_cancellations_find_their_sale(spark):
    """Lines made up for the test."""
    rows = [
        ("100", "1A", 5, "2024-01-01 10:00:00", 2.0, "7"),
        ("101", "1A", 2, "2024-01-02 10:00:00", 2.0, "7"),
        ("102", "1A", 2, "2024-01-02 10:00:00", 3.0, "7.0"),
        ("C103", "1A", -2, "2024-01-04 09:00:00", 2.0, "7"),  # the later invoice of two equal times
        ("C104", "1A", -2, "2024-01-05 10:00:00", 2.0, "7"),
        ("C104", "1A", -2, "2024-01-05 10:00:00", 2.0, "7"),  # 4 in all: only the first sale is large enough
        ("C105", "1A", -9, "2024-01-05 10:00:00", 2.0, "7"),
        ("C106", "1A", -1, "2024-01-01 10:00:00", 2.0, "7"),  # not later than any sale
        ("C107", "1a", -1, "2024-01-09 10:00:00", 2.0, "7"),
        ("C108", "1A", -1, "2024-01-09 10:00:00", 2.0, "8"),
        ("C109", "1A", -1, "2024-01-09 10:00:00", 2.0, None),
    ]
    frame = pd.DataFrame(rows, columns=["invoice", "stock_code", "quantity", "invoice_date", "price", "customer_id"])
    raw = spark.createDataFrame(
        [(i, s, None, q, d, p, c, "France", dt.datetime(2024, 2, 1), "lines.csv") for i, s, q, d, p, c in frame.astype(object).itertuples(index=False)],
        "invoice string, stock_code string, description string, quantity long, invoice_date string, price double, "
        "customer_id string, country string, loaded_at timestamp_ntz, source_file string",
    )
    got = {r.cancellation: (r.cancelled_quantity, r.sale_invoice, r.sale_value, r.days_after) for r in cancellation_matches(raw).collect()}
    nothing = (None, None, None)
    assert got == {
        "C103": (2, "102", 6.0, 1),
        "C104": (4, "100", 10.0, 4),
        "C105": (9, *nothing),
        "C106": (1, *nothing),
        "C107": (1, *nothing),
        "C108": (1, *nothing),
    }


def test_panels_and_migration_cover_their_customers(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    panels = jobs.dashboard_panels(spark, base).toPandas()
    chosen = jobs.filter_customers(spark, base).count()
    assert panels[panels.panel.isin(["kpis", "segments", "revenue"])].groupby("panel").customers.sum().eq(chosen).all()
    nobody = jobs.dashboard.dashboard_panels(jobs.mart_table(spark, base).limit(0)).toPandas()
    assert Counter(nobody.panel) == {"kpis": 1, "at_risk": 1, "playbook": 4}
    moves = jobs.segment_migration_matrix(spark, base).toPandas()
    assert moves.customers.sum() == jobs.rfm_scores(spark, base).count()
