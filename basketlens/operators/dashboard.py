"""Reports over the customer mart that back the retention dashboard.

The mart has one row per customer: customer_id, recency, frequency,
monetary, segment_label, churn_probability, country, avg_order_value.
Every function here is a filter or an aggregate over it; results that feed
a chart are small (one row per label, bin or country).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.ordering import global_row_number, join_per_group
from basketlens.session import written

# Segment labels by tier, from the highest mean spend down, and the three
# campaign actions recommended for each.
PLAYBOOK = (
    (1, "Champions", ("VIP loyalty programs", "Early access to products", "Referral incentives")),
    (2, "Loyal", ("Cross-sell campaigns", "Upsell higher tiers", "Membership offers")),
    (3, "At Risk", ("Re-engagement emails", "Personalized discounts", "Win-back campaigns")),
    (4, "Dormant", ("Final win-back offer", "Survey: why left?", "Consider de-prioritizing")),
)

MART_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "segment_label",
    "churn_probability",
    "country",
    "avg_order_value",
)


def at_risk_flag(threshold: float = 0.5) -> F.Column:
    """Churn probability strictly above ``threshold``; null is not at risk."""
    return F.coalesce(F.col("churn_probability") > F.lit(threshold), F.lit(False))


def filter_customers(
    mart: DataFrame,
    segments: Sequence[str] | None,
    countries: Sequence[str] | None,
    monetary_min: float | None = None,
    monetary_max: float | None = None,
) -> DataFrame:
    """Rows whose label and country are in the chosen lists (exact match; a
    null never matches; an empty list selects nothing) and whose monetary
    value lies within the inclusive bounds (None = unbounded). ``None`` for a
    list means no restriction."""
    cond = F.lit(True)
    if segments is not None:
        cond = cond & (F.col("segment_label").isin(list(segments)) if segments else F.lit(False))
    if countries is not None:
        cond = cond & (F.col("country").isin(list(countries)) if countries else F.lit(False))
    if monetary_min is not None:
        cond = cond & (F.col("monetary") >= F.lit(monetary_min))
    if monetary_max is not None:
        cond = cond & (F.col("monetary") <= F.lit(monetary_max))
    return mart.filter(F.coalesce(cond, F.lit(False)))


def at_risk_customers(mart: DataFrame, threshold: float = 0.5) -> DataFrame:
    return mart.filter(at_risk_flag(threshold))


def filter_domains(mart: DataFrame) -> DataFrame:
    """Choices of the dashboard controls: sorted distinct labels and
    countries (byte order, nulls left out), and the revenue slider's top
    (floor of the maximum monetary value).

    ``collect_set`` buffers hold distinct values only, so the partial
    aggregates stay as small as the label and country lists themselves.
    """
    return mart.agg(
        F.sort_array(F.collect_set("segment_label")).alias("segments"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.floor(F.max("monetary")).cast("bigint").alias("monetary_cap"),
    )


def customer_kpis(mart: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Customers, total revenue (0 when empty), mean order value and percent
    above the churn threshold (null when empty)."""
    n = F.count(F.lit(1))
    return mart.agg(
        n.alias("customers"),
        F.coalesce(F.sum("monetary"), F.lit(0.0)).alias("total_revenue"),
        F.avg("avg_order_value").alias("avg_order_value"),
        F.when(n > 0, F.count_if(at_risk_flag(threshold)) * 100.0 / n).alias("churn_risk_pct"),
    )


def revenue_by_segment(mart: DataFrame) -> DataFrame:
    return (
        mart.filter(F.col("segment_label").isNotNull())
        .groupBy("segment_label")
        .agg(
            F.sum("monetary").alias("total_revenue"),
            F.avg("monetary").alias("avg_revenue"),
            F.count(F.lit(1)).alias("customers"),
        )
    )


def churn_histogram(mart: DataFrame, bins: int = 30) -> DataFrame:
    """Customers per (bin, label), ``bins`` equal bins on [0, 1]; 1.0 falls
    in the last bin."""
    b = F.least(F.floor(F.col("churn_probability") * bins) + 1, F.lit(bins)).cast("int")
    return (
        mart.filter(F.col("churn_probability").isNotNull())
        .groupBy(b.alias("bin"), "segment_label")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(
            "bin",
            "segment_label",
            ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_start"),
            (F.col("bin") / F.lit(float(bins))).alias("bin_end"),
            "customers",
        )
    )


def revenue_at_risk(mart: DataFrame, threshold: float = 0.5) -> DataFrame:
    """At-risk customers and their total monetary value (not weighted by
    probability; 0 when none)."""
    risk = at_risk_flag(threshold)
    return mart.agg(
        F.count_if(risk).alias("at_risk_customers"),
        F.coalesce(F.sum(F.when(risk, F.col("monetary"))), F.lit(0.0)).alias("revenue_at_risk"),
    )


def playbook_frame(spark) -> DataFrame:
    """The four playbook rows (a fixed dimension table)."""
    return spark.createDataFrame(
        [(t, label, list(actions)) for t, label, actions in PLAYBOOK],
        "tier int, segment_label string, actions array<string>",
    )


def segment_playbook(mart: DataFrame) -> DataFrame:
    """Always four rows: tier, label, customers with that exact label (0
    when none) and the label's three actions."""
    counts = mart.groupBy("segment_label").agg(F.count(F.lit(1)).alias("customers"))
    book = playbook_frame(mart.sparkSession)
    return (
        book.join(F.broadcast(counts.filter(F.col("segment_label").isin([p[1] for p in PLAYBOOK]))), "segment_label", "left")
        .select("tier", "segment_label", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"), "actions")
    )


def top_at_risk(mart: DataFrame, threshold: float = 0.5, n: int = 10) -> DataFrame:
    """The ``n`` highest-monetary at-risk customers (ties by lower id),
    numbered 1..n. Runs as a top-k per task, not a full sort."""
    top = at_risk_customers(mart, threshold).orderBy(F.col("monetary").desc(), F.col("customer_id")).limit(n)
    w = Window.orderBy(F.col("monetary").desc(), F.col("customer_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "customer_id",
        "segment_label",
        "monetary",
        "recency",
        "churn_probability",
    )


def customer_landscape(mart: DataFrame) -> DataFrame:
    """Points behind the recency-revenue and frequency-revenue scatters."""
    return mart.select("customer_id", "segment_label", "recency", "frequency", "monetary", "avg_order_value")


def landscape_density(mart: DataFrame) -> DataFrame:
    """Both scatter charts as a bounded number of weighted points.

    A value's cell is its whole part with every digit after the first replaced
    by 0, so cells widen with the value and their number grows with its digits,
    not with the customers. Every customer counts in each chart.
    """

    def cell(column: str) -> F.Column:
        x = F.col(column).cast("double")
        whole = F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x).cast("bigint")
        unit = F.pow(F.lit(10.0), F.length(F.abs(whole).cast("string")) - 1).cast("bigint")
        return whole - whole % unit

    points = F.array(*[F.struct(F.lit(c).alias("chart"), cell(c).alias("x"), cell("monetary").alias("y")) for c in ("recency", "frequency")])
    cells = mart.select("segment_label", F.inline(points))
    return cells.groupBy("chart", "segment_label", "x", "y").agg(F.count(F.lit(1)).alias("customers"))


def segment_distribution(mart: DataFrame) -> DataFrame:
    """Customers and percent per non-null label; ``position`` is 1 for the
    largest (equal ones by label)."""
    counts = mart.filter(F.col("segment_label").isNotNull()).groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("customers")
    )
    # Share of total over the aggregated rows: one row per label.
    total = F.sum("customers").over(Window.partitionBy())
    largest_first = Window.orderBy(F.desc("customers"), "segment_label")
    return counts.select(
        "segment_label",
        "customers",
        (F.col("customers") * 100.0 / total).alias("pct"),
        F.row_number().over(largest_first).alias("position"),
    )


def segment_box_stats(mart: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Per label: quartiles by linear interpolation, whiskers at the most
    extreme values within ``whisker`` x IQR of the box, and outlier counts.

    Quartiles come from exact positions in a distributed global order of
    (label, monetary, customer_id), so a label holding most customers is
    still spread over many tasks.
    """
    rows = mart.filter(F.col("segment_label").isNotNull()).select("segment_label", "monetary", "customer_id")
    numbered = global_row_number(rows, ["segment_label", "monetary", "customer_id"], out="_g")
    per_label = numbered.groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("customers"), F.min("_g").alias("_start")
    )
    pos = F.col("_g") - F.col("_start") + 1
    n = F.col("customers")
    j = join_per_group(numbered, per_label, ["segment_label"])

    def quantile(p: float):
        h = F.lit(p) * (n - 1)
        lo = F.floor(h) + 1
        hi = F.least(lo + 1, n)
        v_lo = F.max(F.when(pos == lo, F.col("monetary")))
        v_hi = F.max(F.when(pos == hi, F.col("monetary")))
        frac = F.first(h - F.floor(h))
        return v_lo + frac * (v_hi - v_lo)

    quarts = j.groupBy("segment_label").agg(
        F.first("customers").alias("customers"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
    )
    fences = quarts.withColumns(
        {
            "_lo": F.col("q1") - whisker * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + whisker * (F.col("q3") - F.col("q1")),
        }
    )
    m = F.col("monetary")
    whiskers = join_per_group(rows, fences, ["segment_label"]).groupBy(*fences.columns).agg(
        F.min(F.when(m >= F.col("_lo"), m)).alias("lower_whisker"),
        F.max(F.when(m <= F.col("_hi"), m)).alias("upper_whisker"),
        F.count_if((m < F.col("_lo")) | (m > F.col("_hi"))).alias("outliers"),
    )
    return whiskers.select(
        "segment_label",
        F.col("customers").cast("bigint").alias("customers"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def revenue_outliers(mart: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Customers whose monetary value lies outside their segment's box-plot
    whiskers, with the fences they fall outside of."""
    stats = segment_box_stats(mart, whisker).select(
        "segment_label",
        (F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + whisker * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    return (
        join_per_group(mart, stats, ["segment_label"])
        .filter((F.col("monetary") < F.col("lower_fence")) | (F.col("monetary") > F.col("upper_fence")))
        .select(
            "customer_id",
            "segment_label",
            "monetary",
            "lower_fence",
            "upper_fence",
            F.when(F.col("monetary") > F.col("upper_fence"), F.lit("high")).otherwise(F.lit("low")).alias("side"),
        )
    )


def at_risk_by_country(mart: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per (country, label), nulls forming their own groups: customers,
    at-risk customers, their revenue and the at-risk percent."""
    risk = at_risk_flag(threshold)
    return mart.groupBy("country", "segment_label").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(risk).alias("at_risk_customers"),
        F.coalesce(F.sum(F.when(risk, F.col("monetary"))), F.lit(0.0)).alias("revenue_at_risk"),
        (F.count_if(risk) * 100.0 / F.count(F.lit(1))).alias("at_risk_pct"),
    )


def campaign_target_list(mart: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every at-risk customer whose label is a playbook label, with the
    label's tier and three actions."""
    book = playbook_frame(mart.sparkSession)
    return at_risk_customers(mart, threshold).join(F.broadcast(book), "segment_label").select(
        "customer_id", "segment_label", "tier", "actions", "monetary", "churn_probability", "country"
    )


def default_selection(mart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dashboard's opening selection: every label and country (nulls
    included) and monetary up to floor(max monetary). Returns the selected
    rows and a one-row frame holding the cap."""
    cap = mart.agg(F.floor(F.max("monetary")).cast("bigint").alias("monetary_cap"))
    cap_value = cap.first()["monetary_cap"]
    selected = mart if cap_value is None else mart.filter(F.col("monetary") <= F.lit(cap_value))
    return selected, cap


PANEL_SCHEMA = {
    "segment_label": "string",
    "position": "int",
    "customer_id": "bigint",
    "customers": "bigint",
    "amount": "double",
    "average": "double",
    "pct": "double",
    "recency": "bigint",
    "churn_probability": "double",
    "actions": "array<string>",
}


def dashboard_panels(selected: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All panels of the dashboard for the selected customers, as one table:
    ``panel`` names the panel, and columns it doesn't use are null."""
    selected = written(selected)
    panels = {
        "kpis": (customer_kpis(selected, threshold), {"amount": "total_revenue", "average": "avg_order_value", "pct": "churn_risk_pct"}),
        "segments": (segment_distribution(selected), {}),
        "revenue": (revenue_by_segment(selected), {"amount": "total_revenue", "average": "avg_revenue"}),
        "histogram": (churn_histogram(selected), {"position": "bin"}),
        "at_risk": (revenue_at_risk(selected, threshold), {"customers": "at_risk_customers", "amount": "revenue_at_risk"}),
        "top_at_risk": (top_at_risk(selected, threshold), {"amount": "monetary"}),
        "playbook": (segment_playbook(selected), {"position": "tier"}),
    }
    parts = []
    for name, (rows, sources) in panels.items():
        values = {c: sources.get(c, c) for c in PANEL_SCHEMA}
        columns = [(F.col(v) if v in rows.columns else F.lit(None)).cast(PANEL_SCHEMA[c]).alias(c) for c, v in values.items()]
        parts.append(rows.select(F.lit(name).alias("panel"), *columns))
    return reduce(DataFrame.unionByName, parts)


def dashboard_refresh(mart: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Headline row of the dashboard for its default selection: cap, KPIs,
    at-risk count and revenue at risk, in one aggregate."""
    selected, cap = default_selection(mart)
    cap_value = cap.first()["monetary_cap"]
    n = F.count(F.lit(1))
    risk = at_risk_flag(threshold)
    return selected.agg(
        F.lit(cap_value).cast("bigint").alias("monetary_cap"),
        n.alias("customers"),
        F.coalesce(F.sum("monetary"), F.lit(0.0)).alias("total_revenue"),
        F.avg("avg_order_value").alias("avg_order_value"),
        F.when(n > 0, F.count_if(risk) * 100.0 / n).alias("churn_risk_pct"),
        F.count_if(risk).alias("at_risk_customers"),
        F.coalesce(F.sum(F.when(risk, F.col("monetary"))), F.lit(0.0)).alias("revenue_at_risk"),
    )
