"""Plan shape: filters reach the scan, no row-at-a-time Python, no pair
explosion, and no window that puts customer-sized data in one task."""

import os

import pytest

from basketlens.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean_transactions", "rfm_scores", "churn_features", "customer_mart", "stratified_split", "roc_auc", "monthly_churn_rate"],
)
def test_no_python_rows_or_pair_joins(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_cleaning_pushes_price_filter_into_scan(spark, data_dir):
    plan = _plan(jobs.clean_transactions(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,0.0)]" in plan


def test_mart_reports_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.revenue_at_risk(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<monetary:double,churn_probability:double>" in plan


def test_rank_windows_are_partitioned(spark, data_dir):
    # The exact RFM ranks must not come from an unpartitioned window over
    # customers: the only unpartitioned windows allowed run over the
    # per-partition offset table.
    df = jobs.rfm_ranks(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "row_number()" not in plan


@pytest.mark.parametrize("name", ["segment_box_stats", "revenue_outliers", "roc_auc", "precision_recall_curve", "approx_roc_auc"])
def test_rows_arent_shuffled_on_their_label_or_model(spark, data_dir, name):
    # So low a threshold makes small tables plan like large ones.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    try:
        plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
