"""Approximate jobs stay within their stated error of the exact jobs."""

import os

import pytest
from pyspark.sql import functions as F

from basketlens.plans import jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_rfm_scores_near_exact(spark, base):
    exact = jobs.rfm_scores(spark, base)
    ranks = jobs.rfm_ranks(spark, base)
    approx = jobs.approx_rfm_scores(spark, base)
    n = exact.count()
    from basketlens.operators.rfm import first_rank_of_score

    bounds = [first_rank_of_score(s, n) for s in range(2, 6)]
    j = exact.join(ranks, "customer_id").join(
        approx.select("customer_id", *[F.col(f"{m}_score").alias(f"a_{m}") for m in ("recency", "frequency", "monetary")], F.col("rfm_score").alias("a_total")),
        "customer_id",
    ).collect()
    assert len(j) == n
    for r in j:
        assert r.a_total == r.a_recency + r.a_frequency + r.a_monetary
        for m in ("recency", "frequency", "monetary"):
            got, exp, rank = r[f"a_{m}"], r[f"{m}_score"], r[f"{m}_rank"]
            assert 1 <= got <= 5
            if got != exp:
                assert abs(got - exp) == 1
                assert min(abs(rank - b) for b in bounds) <= 0.01 * n


def test_approx_describe_quartiles_within_rank_bound(spark, base):
    approx = {r.metric: r for r in jobs.approx_rfm_describe(spark, base).collect()}
    exact = {r.metric: r for r in jobs.rfm_describe(spark, base).collect()}
    values = jobs.rfm_scores(spark, base).toPandas()
    n = len(values)
    for m in ("recency", "frequency", "monetary"):
        for c in ("count", "mean", "std", "min", "max"):
            assert approx[m][c] == exact[m][c]
        ordered = sorted(values[m].tolist())
        for p, c in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = p * (n - 1) + 1
            near = {round(v, 2) for i, v in enumerate(ordered, start=1) if abs(i - target) <= 0.01 * n}
            assert approx[m][c] in near


def test_country_reach_within_five_percent(spark, base):
    clean = jobs.clean_transactions(spark, base)
    exact = {
        r.country: r
        for r in clean.groupBy("country").agg(
            F.countDistinct("customer_id").alias("c"), F.countDistinct("invoice_no").alias("i"), F.count("*").alias("l")
        ).collect()
    }
    got = jobs.approx_country_reach(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.country]
        assert r.lines == e.l
        assert abs(r.customers - e.c) <= 0.05 * e.c
        assert abs(r.invoices - e.i) <= 0.05 * e.i


def test_approx_auc_within_one_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = {r.model: r.auc for r in jobs.roc_auc(spark, base).collect()}
    for r in jobs.approx_roc_auc(spark, base).collect():
        assert abs(r.auc - exact[r.model]) <= 0.01 * exact[r.model]


def test_sampled_silhouette_equals_exact_when_small(spark, base):
    exact = jobs.silhouette_exact(spark, base).first()
    sampled = jobs.silhouette_sampled(spark, base).first()
    assert sampled.customers == exact.customers
    if exact.customers <= 2000:
        assert sampled.silhouette == pytest.approx(exact.silhouette, abs=1e-9)
