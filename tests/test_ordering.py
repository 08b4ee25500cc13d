import random

import pandas as pd
from pyspark.sql import functions as F

from basketlens.operators.ordering import global_row_number, running_totals


def test_global_row_number_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([1, 1, 1, 2, 3, None]) if i % 11 else None, rnd.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k int, v double").repartition(13)
    got = global_row_number(df, [F.col("k").asc_nulls_first(), F.col("v").desc(), "id"], "rn").toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "k", "v"])
    pdf["kk"] = pdf["k"].fillna(-1)
    pdf = pdf.sort_values(["kk", "v", "id"], ascending=[True, False, True]).reset_index(drop=True)
    pdf["rn"] = range(1, len(pdf) + 1)
    merged = got.merge(pdf[["id", "rn"]], on="id", suffixes=("", "_exp"))
    assert len(merged) == 3000
    assert (merged["rn"] == merged["rn_exp"]).all()


def test_running_totals_restart_per_group(spark):
    rnd = random.Random(3)
    rows = [(g, i, rnd.randint(0, 5)) for g in ("a", "b", "c") for i in range(500)]
    rows += [("a", 10_000 + i, 1) for i in range(1500)]  # a heavy group
    df = spark.createDataFrame(rows, "g string, o long, x long").repartition(7)
    got = running_totals(df, ["o"], ["x"], group_cols=["g"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "o", "x"]).sort_values(["g", "o"])
    pdf["exp"] = pdf.groupby("g")["x"].cumsum()
    merged = got.merge(pdf, on=["g", "o"])
    assert len(merged) == len(rows)
    assert (merged["cum_x"] == merged["exp"]).all()
