"""The scheduled refresh: cleaning, RFM, segmentation, churn features, model
comparison, scoring and the customer mart, each written as a table.

Every stage reads the table the previous stage wrote (Parquet under
``out_dir``), so a rerun after a failure can start from any finished stage
and no stage depends on a long lineage.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import cleaning, dashboard, features, metrics, rfm, sampling, segmentation
from basketlens.operators import churn as churn_models
from basketlens.operators.mart import customer_mart
from basketlens.session import prepare_session, reliable_checkpoint
from basketlens.sources import read_invoice_lines, read_legacy_export, table_path


def compare_models(feats: DataFrame, split: DataFrame, params: dict | None = None, folds: int = 5) -> dict[str, DataFrame]:
    """Fit the three churn models on the train rows, score the test rows and
    cross-validate on the training folds.

    Returns ``comparison`` (one row per model), ``scored`` (test rows of
    every model), ``importances`` (tree models) and ``reports``
    (classification report per model)."""
    params = params or {}
    spark = feats.sparkSession
    train, test = churn_models.split_frames(feats, split)
    stats = churn_models.scaler_stats(train)
    w = sampling.class_weight_values(train, "label")
    fold_ids = sampling.stratified_folds(split.filter(F.col("split") == "train"), k=folds)
    test_info = test.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("label").cast("double")).alias("p")).first()

    def held_out(name: str) -> tuple:
        model, scored = churn_models.fit_and_score(name, train, test, stats, w["pos_weight"], params.get(name))
        scored = reliable_checkpoint(scored)
        return model, scored, metrics.ranking_metrics(scored).first()

    names = churn_models.LONGEST_FIRST
    by_fold = churn_models.fold_fits(train, fold_ids, names, stats, w["pos_weight"], folds, params)
    results = churn_models.side_by_side([*(partial(held_out, name) for name in names), *by_fold])
    whole = dict(zip(names, results, strict=False))
    cv = churn_models.fold_table(spark, results[len(names) :]).groupBy("model")
    cv = {r["model"]: r for r in cv.agg(F.avg("auc").alias("mean"), F.stddev_pop("auc").alias("std")).collect()}
    fitted, scored_parts, rows = {}, [], []
    for name in churn_models.MODEL_NAMES:
        fitted[name], scored, m = whole[name]
        scored_parts.append(scored)
        rows.append(
            (
                name,
                int(test_info["n"]),
                None if test_info["p"] is None else 100.0 * test_info["p"],
                m["auc"] if m else None,
                m["average_precision"] if m else None,
                cv[name]["mean"],
                cv[name]["std"],
            )
        )
    scored_all = scored_parts[0].unionByName(scored_parts[1]).unionByName(scored_parts[2])
    comparison = spark.createDataFrame(
        rows,
        "model string, test_rows bigint, test_churn_pct double, auc double, average_precision double, "
        "cv_auc_mean double, cv_auc_std double",
    )
    importances = spark.createDataFrame(
        churn_models.feature_importances(fitted), "model string, feature string, importance double"
    )
    return {
        "comparison": comparison,
        "scored": scored_all,
        "importances": importances,
        "reports": metrics.classification_report(scored_all),
        "models": fitted,
    }


def write_table(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a table under ``out_dir``, never over existing data; read it back."""
    path = os.path.join(out_dir, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def end_to_end_refresh(spark: SparkSession, base_dir: str, out_dir: str, params: dict | None = None) -> DataFrame:
    """Run the whole pipeline over ``base_dir`` and write every table under
    ``out_dir``. Returns a small manifest: each table's name, path and
    row count."""
    prepare_session(spark)
    raw = read_invoice_lines(spark, table_path(base_dir, "invoice_lines"))
    legacy = read_legacy_export(spark, table_path(base_dir, "legacy_invoice_lines"))
    written: list[tuple[str, str, int]] = []

    def put(df: DataFrame, name: str) -> DataFrame:
        stored = write_table(df, out_dir, name)
        written.append((name, os.path.join(out_dir, name), stored.count()))
        return stored

    put(cleaning.raw_profile(raw), "raw_profile")
    put(cleaning.rejected_lines(raw), "quarantine")
    clean = put(cleaning.clean_transactions(raw), "clean_lines")
    put(cleaning.clean_profile(clean), "clean_profile")
    put(cleaning.combine_with_legacy(clean, cleaning.clean_legacy_lines(legacy)), "combined_clean_lines")
    ref = rfm.reference_time(clean)
    scores = put(rfm.rfm_scores(clean, ref, keep_exact=True), "customer_rfm")
    put(rfm.rfm_describe(scores), "rfm_summary")
    segmented = put(
        segmentation.rfm_segmentation(
            scores.select(
                "customer_id", "recency", "frequency", "monetary", "recency_score", "frequency_score", "monetary_score", "rfm_score"
            )
        ),
        "customer_segments",
    )
    put(segmentation.segment_summary(segmented), "segment_summary")
    feats = put(features.churn_features(clean, scores, ref), "churn_features")
    put(features.churn_rate(feats), "churn_rate")
    split = put(sampling.stratified_split(feats.select("customer_id", "is_churned")), "churn_split")
    result = compare_models(feats, split, params)
    put(result["comparison"], "model_comparison")
    put(result["scored"], "scored_test_rows")
    put(result["importances"], "feature_importances")
    put(result["reports"], "classification_reports")
    train, _ = churn_models.split_frames(feats, split)
    stats = churn_models.scaler_stats(train)
    every = churn_models.with_vector(churn_models.model_frame(feats), stats=stats)
    scored_customers = put(
        churn_models._score(result["models"]["logistic_regression"], every, "logistic_regression"), "scored_customers"
    )
    customers = segmented.join(scored_customers.select("customer_id", F.col("probability").alias("churn_probability")), "customer_id", "left")
    mart = customer_mart(customers, clean)
    mart = put(mart, "customer_mart")
    put(dashboard.campaign_target_list(mart), "campaign_targets")
    selected, _ = dashboard.default_selection(mart)
    put(dashboard.dashboard_panels(selected), "dashboard_panels")
    put(dashboard.dashboard_refresh(mart), "dashboard_headline")
    return spark.createDataFrame(written, "table string, path string, rows bigint")
