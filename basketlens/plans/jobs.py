"""Named jobs: each takes a session and the folder holding the landed
tables (``<name>.parquet``) and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls. They compose the
operators of ``basketlens.operators``. Jobs that take ``out_dir`` also write their tables
and reports there.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import baskets, cleaning, dashboard, features, history, metrics, rfm, sampling, segmentation
from basketlens.operators import churn as churn_models
from basketlens.operators.mart import customer_mart as build_mart
from basketlens.operators.mart import standin_churn_probability
from basketlens.plans import refresh
from basketlens.session import checkpoint_dir, prepare_session, reliable_checkpoint, written
from basketlens.sources import (
    read_customer_mart,
    read_export_records,
    read_importances,
    read_invoice_lines,
    read_legacy_export,
    read_scored_rows,
    table_path,
)

# Dashboard selection used by the filter job.
DEFAULT_SEGMENTS = ("Champions", "At Risk")
DEFAULT_COUNTRIES = ("United Kingdom", "Germany", "France")
DEFAULT_MONETARY = (100.0, 5000.0)
RISK_THRESHOLD = 0.5
# How far back customers' earlier state is compared with today's.
HALF_YEAR = dt.timedelta(days=182)


# --- inputs -----------------------------------------------------------------------


def raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_invoice_lines(spark, table_path(base_dir, "invoice_lines"))


def clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_transactions(raw_lines(spark, base_dir))


def mart_table(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_customer_mart(spark, table_path(base_dir, "dashboard_customers"))


def scored_table(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_scored_rows(spark, table_path(base_dir, "holdout_scores"))


def _output_folder(spark: SparkSession, job: str) -> str:
    """A new folder of the session's checkpoint area."""
    return os.path.join(checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex}")


def _put(result: DataFrame, out_dir: str | None, job: str, **reports: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write a job's result under ``out_dir`` (default: a new folder of the
    checkpoint area) as the table ``job``, and each report made from it;
    return the written result."""
    out_dir = out_dir or _output_folder(result.sparkSession, job)
    result = refresh.write_table(result, out_dir, job)
    for name, report in reports.items():
        refresh.write_table(report(result), out_dir, name)
    return result


# --- cleaning ---------------------------------------------------------------------


def clean_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_lines(spark, base_dir)


def ingest_legacy_export(spark: SparkSession, base_dir: str) -> DataFrame:
    legacy = read_legacy_export(spark, table_path(base_dir, "legacy_invoice_lines"))
    return cleaning.combine_with_legacy(clean_lines(spark, base_dir), cleaning.clean_legacy_lines(legacy))


def raw_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.raw_profile(raw_lines(spark, base_dir))


def clean_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_profile(clean_lines(spark, base_dir))


def cleaning_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.cleaning_rejects(raw_lines(spark, base_dir))


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.load_audit(raw_lines(spark, base_dir))


def approx_country_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.country_reach(clean_lines(spark, base_dir))


def customer_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.customer_returns(raw_lines(spark, base_dir))


def reference_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.reference_frame_of_raw(raw_lines(spark, base_dir))


# --- RFM --------------------------------------------------------------------------


def _reference(spark: SparkSession, base_dir: str):
    """Reference time: latest clean sale plus one day (a filtered scan of the
    raw lines, without the re-delivery shuffle)."""
    latest = cleaning.latest_clean_sale(raw_lines(spark, base_dir))
    # Without a clean sale there are no customers, and any time will do.
    return (latest or dt.datetime(1970, 1, 1)) + dt.timedelta(days=1)


def _sales_and_reference(spark: SparkSession, base_dir: str):
    """Clean lines, written once with the columns that customers' features and
    spend are made from, and the reference time read off them."""
    columns = ("customer_id", "invoice_no", "stock_code", "invoice_ts", "quantity", "unit_price")
    clean = written(clean_lines(spark, base_dir).select(*columns))
    # Without a clean sale there are no customers, and any time will do.
    return clean, rfm.reference_time(clean) or dt.datetime(1970, 1, 2)


def _customer_table(spark: SparkSession, base_dir: str):
    """Reference time and the full per-customer aggregates (RFM and churn
    features) from a single pass over the clean lines; only the
    customer-grain table is materialised."""
    ref = _reference(spark, base_dir)
    agg = features.customer_aggregates(clean_lines(spark, base_dir), ref)
    return ref, reliable_checkpoint(agg)


def _rfm_values(spark: SparkSession, base_dir: str):
    """RFM values and reference time from one pass over the clean lines."""
    values, ref = rfm.rfm_table_and_reference(clean_lines(spark, base_dir))
    return values, ref


def _scores(spark: SparkSession, base_dir: str):
    """RFM values, reference time and scores (ranks included). The scores
    join two materialised tables, so reading them more than once recomputes
    nothing upstream."""
    values, ref = _rfm_values(spark, base_dir)
    scores = rfm.score_rfm(values, keep_exact=True, checkpoint=False)
    return values, ref, scores


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, scores = _scores(spark, base_dir)
    return scores.select(
        "customer_id", "recency", "frequency", "monetary", "recency_score", "frequency_score", "monetary_score", "rfm_score"
    )


def rfm_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, scores = _scores(spark, base_dir)
    return scores.select("customer_id", "recency_rank", "frequency_rank", "monetary_rank")


def rfm_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, scores = _scores(spark, base_dir)
    return rfm.rfm_describe(scores)


def approx_rfm_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    values, _ = _rfm_values(spark, base_dir)
    return rfm.approx_rfm_describe(values)


def approx_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    values, _ = _rfm_values(spark, base_dir)
    return rfm.approx_rfm_scores(values)


def standardize_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    values, _ = _rfm_values(spark, base_dir)
    return rfm.standardize_rfm(values)


def rfm_segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.rfm_segment_migration(clean_lines(spark, base_dir), _reference(spark, base_dir))


# --- churn features ---------------------------------------------------------------


def _features(spark: SparkSession, base_dir: str, reused: bool = False) -> DataFrame:
    """The churn table; materialised when the caller reads it repeatedly."""
    _, agg = _customer_table(spark, base_dir)
    scores = rfm.score_rfm(features.rfm_values(agg), checkpoint=False)
    feats = features.features_from_aggregates(agg, scores)
    return reliable_checkpoint(feats) if reused else feats


def churn_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features(spark, base_dir)


def churn_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.churn_rate(_features(spark, base_dir))


def churn_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.feature_matrix(_features(spark, base_dir))


def forward_churn_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.forward_churn_labels(clean_lines(spark, base_dir), _reference(spark, base_dir))


def monthly_churn_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.monthly_churn_rate(clean_lines(spark, base_dir), _reference(spark, base_dir))


# --- splits -----------------------------------------------------------------------


def _split(spark: SparkSession, base_dir: str):
    feats = _features(spark, base_dir, reused=True)
    split = reliable_checkpoint(sampling.stratified_split(feats.select("customer_id", "is_churned")))
    return feats, split


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    _, split = _split(spark, base_dir)
    return split.select("customer_id", "is_churned", "split")


def split_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    _, split = _split(spark, base_dir)
    return sampling.split_balance(split)


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    _, split = _split(spark, base_dir)
    return sampling.class_weights(split.filter(F.col("split") == "train"))


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    _, split = _split(spark, base_dir)
    folds = sampling.stratified_folds(split.filter(F.col("split") == "train"))
    return folds.select("customer_id", "is_churned", "fold")


# --- models -----------------------------------------------------------------------


def _model_inputs(spark: SparkSession, base_dir: str):
    feats, split = _split(spark, base_dir)
    train, test = churn_models.split_frames(feats, split)
    stats = churn_models.scaler_stats(train)
    w = sampling.class_weight_values(train, "label")
    return feats, split, train, test, stats, w


def _fit_one(spark: SparkSession, base_dir: str, name: str):
    _, _, train, test, stats, w = _model_inputs(spark, base_dir)
    return churn_models.fit_and_score(name, train, test, stats, w["pos_weight"])


def churn_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    _, scored = _fit_one(spark, base_dir, "logistic_regression")
    return scored.select("customer_id", "label", "prediction", "probability")


def churn_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    _, scored = _fit_one(spark, base_dir, "random_forest")
    return scored.select("customer_id", "label", "prediction", "probability")


def churn_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    _, scored = _fit_one(spark, base_dir, "boosted_trees")
    return scored.select("customer_id", "label", "prediction", "probability")


def score_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    feats, _, train, _, stats, w = _model_inputs(spark, base_dir)
    model = churn_models.fit_logistic(train, stats)
    every = churn_models.model_frame(feats)
    scored = churn_models._score(model, churn_models.with_vector(every, stats=stats), "logistic_regression")
    return scored.select("customer_id", "label", "prediction", "probability")


def cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    _, split, train, _, stats, w = _model_inputs(spark, base_dir)
    folds = sampling.stratified_folds(split.filter(F.col("split") == "train"))
    return churn_models.cross_validate(train, folds, churn_models.LONGEST_FIRST, stats, w["pos_weight"])


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, train, _, _, w = _model_inputs(spark, base_dir)
    models = {
        "random_forest": churn_models.fit_forest(train),
        "boosted_trees": churn_models.fit_boosted(train, w["pos_weight"]),
    }
    rows = churn_models.feature_importances(models)
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def churn_model_comparison(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, params: dict | None = None
) -> DataFrame:
    """One row per model. The scored test rows, the tree models' feature
    importances and the classification reports are written under ``out_dir``
    (default: a new folder of the checkpoint area)."""
    result = refresh.compare_models(*_split(spark, base_dir), params)
    out_dir = out_dir or _output_folder(spark, "comparison")
    for name in ("scored", "importances", "reports"):
        refresh.write_table(result[name], out_dir, name)
    return result["comparison"]


def end_to_end_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduled refresh, writing every table under a new folder of the
    session's checkpoint area; returns the manifest of written tables."""
    prepare_session(spark)
    return refresh.end_to_end_refresh(spark, base_dir, _output_folder(spark, "refresh"))


# --- segmentation -----------------------------------------------------------------


def _standin(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM rows with the score-based stand-in segment and z-scores."""
    _, _, scores = _scores(spark, base_dir)
    z = rfm.standardize(scores, ["recency", "frequency", "monetary"])
    return z.withColumn("segment", segmentation.standin_segment())


def segment_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return segmentation.segment_tiers(_standin(spark, base_dir))


def cluster_inertia(spark: SparkSession, base_dir: str) -> DataFrame:
    return segmentation.cluster_inertia(_standin(spark, base_dir))


def silhouette_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return segmentation.silhouette_exact(_standin(spark, base_dir))


def silhouette_sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    return segmentation.silhouette_sampled(_standin(spark, base_dir))


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return segmentation.segment_summary(segmentation.label_segments(_standin(spark, base_dir)))


def segment_churn_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    # Features and stand-in segments both come from one customer table.
    _, agg = _customer_table(spark, base_dir)
    scores = rfm.score_rfm(features.rfm_values(agg), checkpoint=False)
    feats = features.features_from_aggregates(agg, scores)
    standin = scores.select("customer_id", "monetary", segmentation.standin_segment().alias("segment"))
    labelled = segmentation.label_segments(standin).select("customer_id", "segment_label")
    return (
        feats.join(labelled, "customer_id")
        .groupBy("segment_label", "is_churned")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("total_revenue").alias("avg_total_revenue"),
            F.avg(F.col("recency_days").cast("double")).alias("avg_recency_days"),
        )
    )


def kmeans_k_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    values, _ = _rfm_values(spark, base_dir)
    return segmentation.kmeans_k_sweep(rfm.standardize_rfm(values))


def rfm_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, scores = _scores(spark, base_dir)
    base = scores.select(
        "customer_id", "recency", "frequency", "monetary", "recency_score", "frequency_score", "monetary_score", "rfm_score"
    )
    return segmentation.rfm_segmentation(base)


def segment_migration_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments of half a year ago against today's, each clustered anew."""
    clean = written(clean_lines(spark, base_dir).select("customer_id", "invoice_no", "invoice_ts", "quantity", "unit_price"))
    values, ref = rfm.rfm_table_and_reference(clean)
    if ref is None:
        return spark.createDataFrame([], "label_before string, label_now string, customers bigint")
    then = ref - HALF_YEAR
    earlier = reliable_checkpoint(rfm.rfm_table(clean.filter(F.col("invoice_ts") < F.lit(then).cast("timestamp_ntz")), then))
    if earlier.isEmpty():
        before = spark.createDataFrame([], "customer_id bigint, segment_label string")
    else:
        before = segmentation.rfm_segmentation(earlier)
    return segmentation.segment_migration(segmentation.rfm_segmentation(values), before)


# --- behaviour over time and baskets ----------------------------------------------


def comeback_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.comeback_rates(clean_lines(spark, base_dir), _reference(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.cohort_retention(ingest_legacy_export(spark, base_dir))


def churn_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    clean, ref = _sales_and_reference(spark, base_dir)
    return history.feature_drift(history.features_as_of(clean, ref - HALF_YEAR), history.features_as_of(clean, ref))


def churn_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the forecast and how good the backtest was."""
    forecast = history.churn_forecast(*_sales_and_reference(spark, base_dir))
    return _put(forecast, out_dir, "churn_forecast", backtest=history.forecast_quality)


def churn_reasons(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes what each feature adds to every customer's churn forecast."""
    reasons = history.forecast_reasons(*_sales_and_reference(spark, base_dir))
    return _put(reasons, out_dir, "churn_reasons")


def spend_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes each customer's expected spend and how good the backtest was."""
    forecast = history.spend_forecast(*_sales_and_reference(spark, base_dir))
    return _put(forecast, out_dir, "spend_forecast", backtest=history.spend_forecast_quality)


def reach_by_span(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one summary of customers per month and answers every span of
    months from these."""
    return history.reach_by_span(_put(history.monthly_reach(clean_lines(spark, base_dir)), out_dir, "monthly_reach"))


def repurchase_reminders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the mailing list of products that customers soon need again."""
    reminders = history.repurchase_reminders(clean_lines(spark, base_dir), _reference(spark, base_dir))
    return _put(reminders, out_dir, "repurchase_reminders")


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.bought_together(clean_lines(spark, base_dir))


def cross_sell_offers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes offers for the customers of the Loyal segment."""
    clean = written(clean_lines(spark, base_dir).select("invoice_no", "customer_id", "stock_code"))
    loyal = mart_table(spark, base_dir).filter(F.col("segment_label") == "Loyal")
    return _put(baskets.cross_sell_offers(clean, loyal, baskets.bought_together(clean)), out_dir, "cross_sell_offers")


def cancellation_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.cancellation_matches(raw_lines(spark, base_dir))


def rfm_after_returns(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes customers' RFM scores over the sales they kept. The reference
    time is that of all clean lines, returned ones included."""
    clean = written(clean_lines(spark, base_dir).select("invoice_no", "customer_id", "stock_code", "invoice_ts", "quantity", "unit_price"))
    items = baskets.remaining_sales(clean, baskets.cancellation_matches(raw_lines(spark, base_dir)))
    return _put(rfm.score_rfm(rfm.rfm_of_items(items, _reference(spark, base_dir))), out_dir, "rfm_after_returns")


# --- one export on its own --------------------------------------------------------


def export_rfm(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Clean one eight-column export (CSV with a header row, or Parquet) and
    score its customers. Writes the scores, the profiles of the export before
    and after cleaning, and summary statistics of the three metrics."""
    prepare_session(spark)
    raw = read_legacy_export(spark, path)
    lines = written(cleaning.clean_legacy_lines(raw))
    scores = rfm.score_rfm(rfm.rfm_table_and_reference(lines)[0], keep_exact=True, checkpoint=False)
    reports = {
        "raw_profile": lambda _: cleaning.raw_profile(raw),
        "clean_profile": lambda _: cleaning.clean_profile(lines),
        "rfm_summary": rfm.rfm_describe,
    }
    scored = _put(scores, out_dir, "customer_rfm", **reports)
    return scored.drop("monetary_exact", "recency_rank", "frequency_rank", "monetary_rank")


def export_file_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM scores from the previous year's export alone."""
    return export_rfm(spark, table_path(base_dir, "legacy_invoice_lines"))


def quoted_export(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Every record of a CSV export. Writes the records, those that can't be
    read as the table ``quarantine``, and how many there are of both."""
    prepare_session(spark)
    counts = [F.count(F.lit(1)).alias("records"), F.count("unreadable").alias("quarantined")]
    return _put(
        read_export_records(spark, path),
        out_dir,
        "records",
        quarantine=lambda r: r.filter(F.col("unreadable").isNotNull()),
        read_report=lambda r: r.agg(*counts),
    )


def score_with_saved_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a churn model to the customers of the previous year's export, save
    it, load it and score today's customers. Writes the model as
    ``churn_model`` and the scores; nothing is fitted to today's customers."""
    from pyspark.ml import PipelineModel

    prepare_session(spark)
    out_dir = out_dir or _output_folder(spark, "saved-model")
    lines = written(cleaning.clean_legacy_lines(read_legacy_export(spark, table_path(base_dir, "legacy_invoice_lines"))))
    ref = rfm.reference_time(lines)
    model = None
    if ref is not None:
        train = reliable_checkpoint(churn_models.model_frame(history.features_as_of(lines, ref)).sort("customer_id"))
        model = churn_models.fit_churn_pipeline(train)
    if model is not None:
        path = os.path.join(out_dir, "churn_model")
        model.save(path)
        model = PipelineModel.load(path)
    customers = churn_models.model_frame(_features(spark, base_dir))
    return _put(churn_models.score_with_pipeline(model, customers), out_dir, "scored_customers")


# --- customer mart ----------------------------------------------------------------


def customer_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, scores = _scores(spark, base_dir)
    standin = scores.withColumns({"segment": segmentation.standin_segment(), "churn_probability": standin_churn_probability()})
    countries = cleaning.latest_countries(raw_lines(spark, base_dir))
    return build_mart(segmentation.label_segments(standin), countries=countries)


# --- dashboard over the mart ------------------------------------------------------


def filter_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    lo, hi = DEFAULT_MONETARY
    return dashboard.filter_customers(mart_table(spark, base_dir), DEFAULT_SEGMENTS, DEFAULT_COUNTRIES, lo, hi)


def at_risk_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.at_risk_customers(mart_table(spark, base_dir), RISK_THRESHOLD)


def filter_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.filter_domains(mart_table(spark, base_dir))


def customer_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.customer_kpis(mart_table(spark, base_dir), RISK_THRESHOLD)


def revenue_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.revenue_by_segment(mart_table(spark, base_dir))


def churn_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.churn_histogram(mart_table(spark, base_dir))


def revenue_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.revenue_at_risk(mart_table(spark, base_dir), RISK_THRESHOLD)


def segment_playbook(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.segment_playbook(mart_table(spark, base_dir))


def top_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.top_at_risk(mart_table(spark, base_dir), RISK_THRESHOLD)


def customer_landscape(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.customer_landscape(mart_table(spark, base_dir))


def landscape_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.landscape_density(mart_table(spark, base_dir))


def segment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.segment_distribution(mart_table(spark, base_dir))


def segment_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.segment_box_stats(mart_table(spark, base_dir))


def revenue_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.revenue_outliers(mart_table(spark, base_dir))


def at_risk_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.at_risk_by_country(mart_table(spark, base_dir), RISK_THRESHOLD)


def campaign_target_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.campaign_target_list(mart_table(spark, base_dir), RISK_THRESHOLD)


def dashboard_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.dashboard_panels(filter_customers(spark, base_dir), RISK_THRESHOLD)


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.dashboard_refresh(mart_table(spark, base_dir), RISK_THRESHOLD)


# --- model evaluation over scored hold-out rows -----------------------------------


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_auc(scored_table(spark, base_dir))


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.average_precision(scored_table(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_curve(scored_table(spark, base_dir))


def precision_recall_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.precision_recall_curve(scored_table(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.confusion_matrix(scored_table(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.classification_report(scored_table(spark, base_dir))


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.approx_roc_auc(scored_table(spark, base_dir))


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.model_leaderboard(scored_table(spark, base_dir))


def top_features(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    return metrics.top_features(read_importances(spark, table_path(base_dir, "model_importances")))
