import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens.functions import (
    customer_id_from_float,
    customer_id_from_text,
    elapsed_days,
    is_weekend,
    parse_invoice_ts,
    quintile_score,
    round_half_even,
)


def test_quintile_cut_matches_equal_count_bins(spark):
    for n, expected in [(2, [1, 5]), (3, [1, 3, 5]), (8, [1, 1, 2, 3, 3, 4, 5, 5]), (7, [1, 1, 2, 3, 4, 5, 5]), (1, [1])]:
        df = spark.range(1, n + 1).select(quintile_score(F.col("id"), F.lit(n)).alias("s")).orderBy(F.monotonically_increasing_id())
        assert [r.s for r in df.collect()] == expected


def test_quintile_cut_against_brute_force(spark):
    # Equal-count bins: rank r of n lands in bin ceil(5 r / n) when counted on
    # the interpolated quantile edges of 1..n; check every n up to 60.
    import numpy as np

    for n in range(2, 61):
        ranks = np.arange(1, n + 1)
        edges = np.quantile(ranks, np.linspace(0, 1, 6))
        brute = np.clip(np.searchsorted(edges, ranks, side="left"), 1, 5)
        got = spark.range(1, n + 1).select(quintile_score(F.col("id"), F.lit(n)).alias("s")).collect()
        assert sorted(r.s for r in got) == sorted(brute.tolist()), n


def test_round_half_even(spark):
    row = spark.range(1).select(
        round_half_even(F.lit(0.25), 1).alias("a"),
        round_half_even(F.lit(0.545), 2).alias("b"),
        round_half_even(F.lit(0.575), 2).alias("c"),
    ).first()
    assert (row.a, row.b, row.c) == (0.2, 0.55, 0.57)


def test_elapsed_days_floors(spark):
    start = dt.datetime(2024, 1, 1, 12, 0)
    rows = spark.createDataFrame(
        [(start, dt.datetime(2024, 1, 3, 11, 59)), (start, dt.datetime(2024, 1, 1, 11, 0))], "s timestamp_ntz, e timestamp_ntz"
    ).select(elapsed_days("s", "e").alias("d")).collect()
    assert [r.d for r in rows] == [1, -1]


def test_customer_id_forms(spark):
    # Made-up customer texts covering the accepted and rejected forms.
    df = spark.createDataFrame([("14530.0",), ("14530",), (" 14530 ",), ("",), (None,), ("12.5",), ("abc",)], "c string")
    assert [r.x for r in df.select(customer_id_from_text("c").alias("x")).collect()] == [14530, 14530, 14530, None, None, None, None]
    df = spark.createDataFrame([(14530.0,), (float("nan"),), (1.5,), (None,)], "c double")
    assert [r.x for r in df.select(customer_id_from_float("c").alias("x")).collect()] == [14530, None, None, None]


def test_parse_both_formats_and_fail_on_other(spark):
    df = spark.createDataFrame([("2024-01-06 10:00:00",), ("1/6/2024 9:05",), ("12/31/2023 23:59",), (None,)], "t string")
    got = [r.ts for r in df.select(parse_invoice_ts("t").alias("ts")).collect()]
    assert got == [dt.datetime(2024, 1, 6, 10), dt.datetime(2024, 1, 6, 9, 5), dt.datetime(2023, 12, 31, 23, 59), None]
    bad = spark.createDataFrame([("06.01.2024",)], "t string")
    with pytest.raises(Exception, match="neither accepted format"):
        bad.select(parse_invoice_ts("t")).collect()


def test_weekend_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 6),), (dt.datetime(2024, 1, 8),), (None,)], "t timestamp_ntz")
    assert [r.w for r in df.select(is_weekend("t").alias("w")).collect()] == [True, False, False]
