"""The scheduled refresh and the model comparison, with small models."""

import os

import pytest
from basketlens.plans import jobs, refresh

SMALL = {"random_forest": {"trees": 5, "depth": 4}, "boosted_trees": {"rounds": 3, "depth": 3}}


def test_refresh_writes_every_table_of_its_manifest(spark, data_dir, tmp_path):
    manifest = refresh.end_to_end_refresh(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "out"), SMALL).collect()
    tables = {r.table: spark.read.parquet(r.path) for r in manifest}
    assert all(tables[r.table].count() == r.rows for r in manifest)
    customers = tables["customer_rfm"].count()
    assert customers == tables["customer_mart"].count() == tables["scored_customers"].count() > 0
    assert {r.panel for r in tables["dashboard_panels"].select("panel").distinct().collect()} >= {"kpis", "revenue", "playbook"}
    assert tables["clean_profile"].first().clean_rows == tables["clean_lines"].count()


def test_comparison_keeps_scores_importances_and_reports(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    rows = jobs.churn_model_comparison(spark, os.path.join(data_dir, "sf0.001"), out, SMALL).collect()
    assert len(rows) == 3
    assert all(r.auc >= 0.9 and r.cv_auc_mean == pytest.approx(r.auc, abs=0.1) for r in rows)
    scored = spark.read.parquet(f"{out}/scored")
    assert scored.count() == sum(r.test_rows for r in rows)
    assert spark.read.parquet(f"{out}/importances").count() == 36
    assert spark.read.parquet(f"{out}/reports").select("model").distinct().count() == 3
