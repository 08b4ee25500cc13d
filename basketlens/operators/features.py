"""Customer-level churn features and labels.

All per-customer aggregates (orders, revenue, items, products, first and
last purchase, mean unit price, weekend share, recent and prior revenue)
come from one ``groupBy`` over the clean lines, instead of one pass and one
join per feature.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import days_before, elapsed_days, is_weekend, ntz_literal, safe_divide
from basketlens.operators.rfm import exact_revenue, reference_time, rfm_scores
from basketlens.session import reliable_checkpoint

# The eighteen churn features, in model vector order.
FEATURES = (
    "total_orders",
    "total_revenue",
    "total_items",
    "unique_products",
    "avg_unit_price",
    "avg_order_value",
    "avg_basket_size",
    "tenure_days",
    "recency_days",
    "orders_per_month",
    "weekend_ratio",
    "recent_revenue",
    "prior_revenue",
    "revenue_trend",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "rfm_score",
)

# Features that restate the label (it is a threshold on recency_days).
LEAKING_FEATURES = ("recency_days", "recent_revenue", "revenue_trend", "recency_score", "rfm_score")

LEAK_FREE_FEATURES = tuple(f for f in FEATURES if f not in LEAKING_FEATURES)


def customer_aggregates(clean: DataFrame, reference_ts: dt.datetime, trend_days: int = 90) -> DataFrame:
    """Per customer raw aggregates in a single pass over the clean lines:
    everything RFM and the churn features need (``monetary_exact`` is the
    decimal revenue sum)."""
    ref = ntz_literal(reference_ts)
    cutoff = days_before(ref, trend_days)
    rev = exact_revenue()
    recent = F.col("invoice_ts") >= cutoff
    agg = clean.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("total_orders"),
        F.sum(rev).alias("_revenue"),
        F.sum("quantity").alias("total_items"),
        F.count_distinct("stock_code").alias("unique_products"),
        F.avg("unit_price").alias("avg_unit_price"),
        F.min("invoice_ts").alias("first_purchase"),
        F.max("invoice_ts").alias("last_purchase"),
        F.avg(is_weekend("invoice_ts").cast("double")).alias("weekend_ratio"),
        F.sum(F.when(recent, rev)).alias("_recent"),
        F.sum(F.when(~recent, rev)).alias("_prior"),
    )
    zero = F.lit(0).cast("double")
    return agg.select(
        "customer_id",
        "first_purchase",
        "last_purchase",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("_revenue").cast("double").alias("total_revenue"),
        F.col("total_items").cast("bigint").alias("total_items"),
        F.col("unique_products").cast("bigint").alias("unique_products"),
        "avg_unit_price",
        "weekend_ratio",
        F.coalesce(F.col("_recent").cast("double"), zero).alias("recent_revenue"),
        F.coalesce(F.col("_prior").cast("double"), zero).alias("prior_revenue"),
        elapsed_days("first_purchase", ref).alias("tenure_days"),
        elapsed_days("last_purchase", ref).alias("recency_days"),
        F.col("_revenue").alias("monetary_exact"),
    )


def weekend_flag(lines: DataFrame, ts: str = "invoice_ts", out: str = "is_weekend") -> DataFrame:
    """True on Saturday and Sunday, false for a missing time."""
    return lines.withColumn(out, is_weekend(ts))


def revenue_period(lines: DataFrame, reference_ts: dt.datetime, trend_days: int = 90, out: str = "period") -> DataFrame:
    """'recent' for lines at or after the reference time minus
    ``trend_days`` days, 'prior' for earlier ones."""
    cutoff = days_before(ntz_literal(reference_ts), trend_days)
    return lines.withColumn(out, F.when(F.col("invoice_ts") >= cutoff, "recent").otherwise("prior"))


def fill_missing_features(df: DataFrame, cols=FEATURES) -> DataFrame:
    """Missing feature values become 0."""
    return df.fillna(0, subset=list(cols))


def churn_label(df: DataFrame, churn_days: int = 90, recency: str = "recency_days", out: str = "is_churned") -> DataFrame:
    """1 when recency is strictly above ``churn_days``, else 0."""
    return df.withColumn(out, (F.col(recency) > churn_days).cast("int"))


def rfm_values(aggregates: DataFrame) -> DataFrame:
    """The RFM table (customer_id, recency, frequency, monetary and the exact
    monetary sum) read off the customer aggregates."""
    return aggregates.select(
        "customer_id",
        F.col("recency_days").alias("recency"),
        F.col("total_orders").alias("frequency"),
        F.col("total_revenue").alias("monetary"),
        "monetary_exact",
    )


def features_from_aggregates(aggregates: DataFrame, scores: DataFrame, churn_days: int = 90) -> DataFrame:
    """Derived features, label and scores on top of ``customer_aggregates``."""
    zero = F.lit(0.0)
    derived = aggregates.withColumns(
        {
            "avg_order_value": F.coalesce(safe_divide("total_revenue", "total_orders"), zero),
            "avg_basket_size": F.coalesce(safe_divide("total_items", "total_orders"), zero),
            "orders_per_month": F.coalesce(
                safe_divide(F.col("total_orders"), F.col("tenure_days") / F.lit(30.0) + F.lit(1.0)), zero
            ),
            "revenue_trend": F.coalesce(safe_divide("recent_revenue", F.col("prior_revenue") + F.lit(1.0)), zero),
            "is_churned": (F.col("recency_days") > churn_days).cast("int"),
        }
    )
    joined = derived.join(
        scores.select("customer_id", "recency_score", "frequency_score", "monetary_score", "rfm_score"),
        "customer_id",
        "left",
    )
    return joined.select("customer_id", "first_purchase", "last_purchase", *FEATURES, "is_churned")


def churn_features(
    clean: DataFrame,
    scores: DataFrame | None = None,
    reference_ts: dt.datetime | None = None,
    churn_days: int = 90,
    trend_days: int = 90,
) -> DataFrame:
    """The eighteen churn features and the inactivity label per customer.

    ``is_churned`` is 1 when ``recency_days`` is strictly above
    ``churn_days``. The trend window (``trend_days``) is independent of the
    label threshold. Zero divisors give 0.
    """
    if reference_ts is None:
        reference_ts = reference_time(clean)
    if scores is None:
        scores = rfm_scores(clean, reference_ts)
    base = customer_aggregates(clean, reference_ts, trend_days)
    return features_from_aggregates(base, scores, churn_days)


def churn_rate(features: DataFrame) -> DataFrame:
    """Customers, number of features and percent churned (unrounded)."""
    return features.agg(
        F.count(F.lit(1)).alias("customers"),
        F.lit(len(FEATURES)).cast("int").alias("feature_count"),
        (F.avg(F.col("is_churned").cast("double")) * 100.0).alias("churned_pct"),
    )


def feature_matrix(features: DataFrame, label: str = "is_churned") -> DataFrame:
    """Model-ready arrays: the 18 features in order (null as 0), the 13
    leak-free ones, and the label."""

    def arr(names):
        return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in names])

    return features.select(
        "customer_id",
        arr(FEATURES).alias("features"),
        arr(LEAK_FREE_FEATURES).alias("leak_free"),
        F.col(label).cast("int").alias("label"),
    )


def forward_churn_labels(clean: DataFrame, reference_ts: dt.datetime | None = None, trend_days: int = 90) -> DataFrame:
    """A label that can be forecast: features as of cutoff C = R - 90 days,
    labelled by whether the customer buys again at or after C."""
    if reference_ts is None:
        reference_ts = reference_time(clean)
    cutoff_ts = reference_ts - dt.timedelta(days=trend_days)
    c = ntz_literal(cutoff_ts)
    before = F.col("invoice_ts") < c
    rev = exact_revenue()
    agg = clean.groupBy("customer_id").agg(
        F.max(F.when(before, F.col("invoice_ts"))).alias("_last"),
        F.min(F.when(before, F.col("invoice_ts"))).alias("_first"),
        F.count_distinct(F.when(before, F.col("invoice_no"))).alias("frequency"),
        F.sum(F.when(before, rev)).alias("_monetary"),
        F.max(F.when(~before, F.lit(1)).otherwise(F.lit(0))).alias("bought_after"),
    )
    return agg.filter(F.col("_first").isNotNull()).select(
        "customer_id",
        elapsed_days("_last", c).alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("_monetary").cast("double"), F.lit(0.0)).alias("monetary"),
        elapsed_days("_first", c).alias("tenure_days"),
        F.col("bought_after").cast("int").alias("bought_after"),
        (F.lit(1) - F.col("bought_after")).cast("int").alias("churned_next_90d"),
    )


def monthly_churn_rate(clean: DataFrame, reference_ts: dt.datetime | None = None, churn_days: int = 90) -> DataFrame:
    """Churn rate at each month start M after the first sale and up to the
    reference time: among customers with a line before M, the share whose
    latest line before M is more than ``churn_days`` whole days old.

    Instead of evaluating every (customer, snapshot) pair, each customer's
    purchase months become intervals of snapshots: a customer is known
    from the month after its first purchase month, and the purchase month
    m_i stays the latest one for snapshots up to the next purchase month.
    Within that span the customer counts as churned from the first month
    start at least ``churn_days + 1`` days after the month's last sale. The
    interval ends become +1 / -1 events; summing events per month and a
    running total over the (time-bounded) list of months gives the counts.
    """
    if reference_ts is None:
        reference_ts = reference_time(clean)
    spark = clean.sparkSession
    schema = "snapshot timestamp_ntz, known_customers bigint, churned bigint, churned_pct double"
    if reference_ts is None:
        return spark.createDataFrame([], schema)
    ref = ntz_literal(reference_ts)
    one_month = F.expr("INTERVAL 1 MONTH")
    # Customer-month grain, read twice below, so it is materialised once.
    monthly = reliable_checkpoint(
        clean.groupBy("customer_id", F.date_trunc("month", "invoice_ts").alias("month")).agg(
            F.max("invoice_ts").alias("last_sale"), F.min("invoice_ts").alias("first_sale")
        )
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    ready = F.col("last_sale") + F.make_dt_interval(F.lit(churn_days + 1))
    ready_month = F.date_trunc("month", ready)
    spans = monthly.select(
        "customer_id",
        "month",
        "first_sale",
        (F.row_number().over(w) == 1).alias("is_first"),
        (F.col("month") + one_month).alias("span_from"),
        F.lead("month").over(w).alias("span_to"),
        F.greatest(
            F.col("month") + one_month,
            F.when(ready_month < ready, ready_month + one_month).otherwise(ready_month),
        ).alias("churn_from"),
    )
    known_events = spans.filter("is_first").select(
        F.col("span_from").alias("at"), F.lit(1).alias("known"), F.lit(0).alias("churned")
    )
    churn_on = spans.filter(F.col("span_to").isNull() | (F.col("churn_from") <= F.col("span_to")))
    churn_start = churn_on.select(F.col("churn_from").alias("at"), F.lit(0).alias("known"), F.lit(1).alias("churned"))
    churn_stop = churn_on.filter(F.col("span_to").isNotNull()).select(
        (F.col("span_to") + one_month).alias("at"), F.lit(0).alias("known"), F.lit(-1).alias("churned")
    )
    events = (
        known_events.unionByName(churn_start)
        .unionByName(churn_stop)
        .groupBy("at")
        .agg(F.sum("known").alias("known"), F.sum("churned").alias("churned"))
    )
    first_sale = monthly.agg(F.min("first_sale").alias("f"))
    first_month, last_month = F.date_trunc("month", "f") + one_month, F.date_trunc("month", ref)
    months = first_sale.select(
        F.explode(F.when(first_month <= last_month, F.sequence(first_month, last_month, one_month))).alias("at")
    ).select(F.col("at").cast("timestamp_ntz").alias("at"), F.lit(0).alias("known"), F.lit(0).alias("churned"), F.lit(True).alias("snap"))
    # Months span at most the sales period, so this table is small however
    # many lines or customers there are.
    timeline = (
        events.withColumn("snap", F.lit(False))
        .unionByName(months)
        .groupBy("at")
        .agg(F.sum("known").alias("known"), F.sum("churned").alias("churned"), F.max("snap").alias("snap"))
    )
    run = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = timeline.select(
        "at",
        "snap",
        F.sum("known").over(run).alias("known_customers"),
        F.sum("churned").over(run).alias("churned"),
    )
    # Snapshots start the month after the first sale, so each is later than it.
    return (
        counted.filter("snap")
        .filter(F.col("at") <= ref)
        .select(
            F.col("at").cast("timestamp_ntz").alias("snapshot"),
            F.col("known_customers").cast("bigint").alias("known_customers"),
            F.col("churned").cast("bigint").alias("churned"),
            (F.col("churned") * 100.0 / F.col("known_customers")).alias("churned_pct"),
        )
    )
