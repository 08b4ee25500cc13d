"""Recency, frequency and monetary value per customer, their exact global
ranks, quintile scores and summary statistics.

Score 1 is best: the most recent, most frequent and highest-spending
customers get rank 1 and so score 1, and an RFM total of 3 is the best.
Money is summed as an exact decimal, so ranks on monetary value do not
depend on the order in which partial sums are combined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    ntz_literal,
    MONEY,
    days_before,
    elapsed_days,
    quintile_score,
    round_half_even,
)
from basketlens.operators.ordering import global_row_number
from basketlens.session import reliable_checkpoint

METRICS = ("recency", "frequency", "monetary")


def exact_revenue(quantity: str = "quantity", unit_price: str = "unit_price") -> F.Column:
    """Line revenue as an exact decimal (prices carry at most four places)."""
    return F.col(quantity).cast("decimal(20,0)") * F.col(unit_price).cast(MONEY)


def reference_time(clean: DataFrame) -> dt.datetime | None:
    """Latest clean sale time plus one day, time of day kept. Dropped lines
    (even a later cancellation) never move it. One scalar is collected."""
    row = clean.agg(F.max("invoice_ts").alias("m")).first()
    latest = row["m"] if row else None
    return None if latest is None else latest + dt.timedelta(days=1)


def reference_frame(clean: DataFrame, trend_days: int = 90) -> DataFrame:
    """One row: ``reference_ts`` and ``trend_cutoff`` = reference minus
    ``trend_days`` days."""
    ref = F.max("invoice_ts") + F.make_dt_interval(F.lit(1))
    return clean.agg(ref.alias("reference_ts")).select(
        "reference_ts", days_before("reference_ts", trend_days).alias("trend_cutoff")
    )


def _rfm_aggregate(clean: DataFrame) -> DataFrame:
    return clean.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("_last"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum(exact_revenue()).alias("monetary_exact"),
    )


def _rfm_columns(agg: DataFrame, reference_ts: dt.datetime) -> DataFrame:
    return agg.select(
        "customer_id",
        elapsed_days("_last", ntz_literal(reference_ts)).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary_exact").cast("double").alias("monetary"),
        "monetary_exact",
    )


def rfm_table(clean: DataFrame, reference_ts: dt.datetime | None = None) -> DataFrame:
    """Per customer: ``recency`` (whole days from the last purchase to the
    reference time), ``frequency`` (distinct invoices) and ``monetary``
    (revenue). ``monetary_exact`` keeps the decimal sum for ranking."""
    if reference_ts is None:
        return rfm_table_and_reference(clean)[0]
    return _rfm_columns(_rfm_aggregate(clean), reference_ts)


def rfm_table_and_reference(clean: DataFrame) -> tuple[DataFrame, dt.datetime | None]:
    """The RFM table and its reference time (latest sale plus one day) from
    one pass over the clean lines: the per-customer aggregate is
    materialised, and the reference time is read off it (the latest sale is
    the latest of the customers' last purchases)."""
    agg = reliable_checkpoint(_rfm_aggregate(clean))
    latest = agg.agg(F.max("_last").alias("m")).first()["m"]
    reference_ts = None if latest is None else latest + dt.timedelta(days=1)
    if reference_ts is None:
        return agg.select(
            "customer_id",
            F.lit(None).cast("bigint").alias("recency"),
            F.col("frequency").cast("bigint").alias("frequency"),
            F.col("monetary_exact").cast("double").alias("monetary"),
            "monetary_exact",
        ), None
    return _rfm_columns(agg, reference_ts), reference_ts


def rfm_of_items(items: DataFrame, reference_ts: dt.datetime) -> DataFrame:
    """The RFM table of items (a row per invoice and product, with the exact
    ``revenue`` that counts) instead of lines."""
    totals = items.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("_last"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("revenue").alias("monetary_exact"),
    )
    return _rfm_columns(totals, reference_ts)


def _metric_keys(rfm: DataFrame) -> DataFrame:
    """One row per (customer, metric) with a sort value in which smaller is
    better: recency ascending, frequency and monetary descending."""
    key = "decimal(38,4)"
    monetary = F.col("monetary_exact") if "monetary_exact" in rfm.columns else F.col("monetary").cast(key)
    entries = F.array(
        F.struct(F.lit(0).alias("metric"), F.col("recency").cast(key).alias("sort_value")),
        F.struct(F.lit(1).alias("metric"), (-F.col("frequency")).cast(key).alias("sort_value")),
        F.struct(F.lit(2).alias("metric"), (-monetary).cast(key).alias("sort_value")),
    )
    return rfm.select("customer_id", F.explode(entries).alias("e")).select("customer_id", "e.metric", "e.sort_value")


def rfm_ranks(rfm: DataFrame, n: int | None = None) -> DataFrame:
    """Exact 1..n ranks by recency ascending, frequency descending and
    monetary descending, equal values ordered by ``customer_id``.

    All three orders are computed in one distributed sort of 3n rows keyed
    by (metric, value, customer_id); no single task sees all customers.
    """
    if n is None:
        n = rfm.count()
    keyed = _metric_keys(rfm)
    numbered = global_row_number(keyed, ["metric", "sort_value", "customer_id"], out="_global_pos")
    in_metric = F.col("_global_pos") - F.col("metric").cast("bigint") * F.lit(n)
    return numbered.groupBy("customer_id").agg(
        F.max(F.when(F.col("metric") == 0, in_metric)).alias("recency_rank"),
        F.max(F.when(F.col("metric") == 1, in_metric)).alias("frequency_rank"),
        F.max(F.when(F.col("metric") == 2, in_metric)).alias("monetary_rank"),
    )


def scores_from_ranks(ranked: DataFrame, n: int, bins: int = 5, best_is_high: bool = False) -> DataFrame:
    """Quintile scores from ranks, plus their total ``rfm_score``."""
    scores = {}
    for m in METRICS:
        s = quintile_score(f"{m}_rank", F.lit(n), bins)
        scores[f"{m}_score"] = (F.lit(bins + 1) - s).cast("int") if best_is_high else s
    out = ranked.withColumns(scores)
    return out.withColumn(
        "rfm_score", (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("int")
    )


def rfm_scores(
    clean: DataFrame,
    reference_ts: dt.datetime | None = None,
    bins: int = 5,
    keep_exact: bool = False,
    checkpoint: bool = True,
    best_is_high: bool = False,
) -> DataFrame:
    """The customer RFM table: recency, frequency, monetary, the three
    quintile scores (1 best, or 5 best with ``best_is_high``) and their
    total."""
    return score_rfm(rfm_table(clean, reference_ts), bins, keep_exact, checkpoint, best_is_high)


def score_rfm(
    rfm: DataFrame,
    bins: int = 5,
    keep_exact: bool = False,
    checkpoint: bool = True,
    best_is_high: bool = False,
) -> DataFrame:
    """Exact ranks and quintile scores for an RFM table (customer_id,
    recency, frequency, monetary and optionally monetary_exact)."""
    if checkpoint:
        rfm = reliable_checkpoint(rfm)
    n = rfm.count()
    ranks = rfm_ranks(rfm, n)
    scored = scores_from_ranks(rfm.join(ranks, "customer_id"), n, bins, best_is_high)
    cols = [
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rfm_score",
    ]
    if keep_exact:
        cols += ["monetary_exact", "recency_rank", "frequency_rank", "monetary_rank"]
    return scored.select(*cols)


def _summary(rfm: DataFrame, quartiles: dict[str, list[F.Column]], places: int) -> DataFrame:
    """One row per metric, all from a single aggregate; ``quartiles`` holds
    each metric's three aggregate expressions."""
    rows = []
    for m in METRICS:
        value = F.col(m).cast("double")
        exact = m == "monetary" and "monetary_exact" in rfm.columns
        stats = {
            "mean": F.avg("monetary_exact").cast("double") if exact else F.avg(value),
            "std": F.stddev_samp(value),
            "min": F.min(value),
            **dict(zip(("q25", "q50", "q75"), quartiles[m], strict=True)),
            "max": F.max(value),
        }
        rounded = [round_half_even(c, places).alias(name) for name, c in stats.items()]
        rows.append(F.struct(F.lit(m).alias("metric"), F.count(F.lit(1)).alias("count"), *rounded))
    return rfm.agg(F.array(*rows).alias("metrics")).select(F.inline("metrics"))


def rfm_describe(rfm_ranked: DataFrame, n: int | None = None, places: int = 2) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each metric,
    rounded half to even.

    Quartiles interpolate between order statistics at position p(n-1). They
    are read from the exact ranks (ascending position = rank for recency,
    n + 1 - rank for the descending metrics), so no group holds all values.
    """
    if n is None:
        n = rfm_ranked.count()

    def quartile(m: str, p: float) -> F.Column:
        position = F.col(f"{m}_rank") if m == "recency" else F.lit(n + 1) - F.col(f"{m}_rank")
        at = p * max(n - 1, 0)
        low = int(at) + 1
        below, above = (F.max(F.when(position == i, F.col(m).cast("double"))) for i in (low, min(low + 1, max(n, 1))))
        return below + F.lit(at - int(at)) * (above - below)

    return _summary(rfm_ranked, {m: [quartile(m, p) for p in (0.25, 0.5, 0.75)] for m in METRICS}, places)


def approx_rfm_describe(rfm: DataFrame, accuracy: int = 10_000, places: int = 2) -> DataFrame:
    """As ``rfm_describe`` but quartiles come from ``percentile_approx``
    (bounded memory, no sort); every other statistic is exact."""

    def quartiles(m: str) -> list[F.Column]:
        found = F.percentile_approx(F.col(m).cast("double"), [0.25, 0.5, 0.75], accuracy)
        return [found[i] for i in range(3)]

    return _summary(rfm, {m: quartiles(m) for m in METRICS}, places)


def standardize(df: DataFrame, cols: list[str], suffix: str = "_z", fit_on: DataFrame | None = None) -> DataFrame:
    """Z-scores with the population standard deviation; a constant column is
    divided by 1. Means and deviations come from ``fit_on`` (default: the
    frame itself) as one bounded row collected to the driver."""
    source = fit_on if fit_on is not None else df
    stats = source.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
    ).first()
    out = {}
    for c in cols:
        mean = stats[f"m_{c}"] or 0.0
        std = stats[f"s_{c}"]
        std = 1.0 if (std is None or std == 0.0) else std
        out[f"{c}{suffix}"] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(std)
    return df.withColumns(out)


def standardize_rfm(rfm: DataFrame) -> DataFrame:
    """Recency, frequency and monetary as z-scores, as clustering sees them."""
    z = standardize(rfm, list(METRICS))
    return z.select("customer_id", "recency_z", "frequency_z", "monetary_z")


def rfm_segment_migration(clean: DataFrame, reference_ts: dt.datetime | None = None, lookback_days: int = 182) -> DataFrame:
    """Customers per (earlier, current) RFM total. The earlier table scores
    only lines before R1 = R - ``lookback_days`` days against R1 and ranks
    only the customers who had such lines; ``score_before`` is null for the
    others.

    Both tables come from one pass over the lines: a single per-customer
    aggregate carries the all-time and the before-R1 values.
    """
    if reference_ts is None:
        reference_ts = reference_time(clean)
    earlier_ts = reference_ts - dt.timedelta(days=lookback_days)
    before = F.col("invoice_ts") < ntz_literal(earlier_ts)
    rev = exact_revenue()
    agg = reliable_checkpoint(
        clean.groupBy("customer_id").agg(
            F.max("invoice_ts").alias("_last"),
            F.count_distinct("invoice_no").alias("frequency"),
            F.sum(rev).alias("monetary_exact"),
            F.max(F.when(before, F.col("invoice_ts"))).alias("_last_before"),
            F.count_distinct(F.when(before, F.col("invoice_no"))).alias("_frequency_before"),
            F.sum(F.when(before, rev)).alias("_monetary_before"),
        )
    )
    after = score_rfm(_rfm_columns(agg, reference_ts), checkpoint=False)
    earlier_values = agg.filter(F.col("_last_before").isNotNull()).select(
        "customer_id",
        F.col("_last_before").alias("_last"),
        F.col("_frequency_before").alias("frequency"),
        F.col("_monetary_before").alias("monetary_exact"),
    )
    earlier = score_rfm(_rfm_columns(earlier_values, earlier_ts), checkpoint=False)
    return (
        after.select("customer_id", F.col("rfm_score").alias("score_after"))
        .join(earlier.select("customer_id", F.col("rfm_score").alias("score_before")), "customer_id", "left")
        .groupBy("score_before", "score_after")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def first_rank_of_score(score: int, n: int, bins: int = 5) -> int:
    """Smallest rank r (1-based, of n) whose quintile score is ``score``."""
    if score <= 1 or n <= 1:
        return 1
    return 1 + -(-((score - 1) * (n - 1) + 1) // bins)


def approx_rfm_scores(rfm_values: DataFrame, n: int | None = None, accuracy: int = 10_000, bins: int = 5) -> DataFrame:
    """Quintile scores from approximate cut points instead of exact ranks.

    For each metric the order key is (value, customer_id) with smaller =
    better. Each cut point is found in two bounded aggregates: the value at
    the cut comes from ``percentile_approx`` (rank error at most
    n / ``accuracy``), then exact counts below and at that value fix how
    many of its tied customers fall before the cut, and a second
    ``percentile_approx`` over those customers' ids splits the tie. No sort
    or shuffle of the customer table is needed; the table is read three
    times.
    """
    if n is None:
        n = rfm_values.count()
    sv = {
        "recency": F.col("recency").cast("double"),
        "frequency": -F.col("frequency").cast("double"),
        "monetary": -F.col("monetary").cast("double"),
    }
    # A single customer scores 1 throughout: there is nothing to cut.
    targets = {s: first_rank_of_score(s, n, bins) for s in range(2, bins + 1)} if n > 1 else {}
    frac = {s: (targets[s] - 1) / max(n - 1, 1) for s in targets}
    first = rfm_values.agg(
        *[F.percentile_approx(sv[m], [frac[s] for s in targets], accuracy).alias(m) for m in METRICS]
    ).first() if targets else {}
    cuts = {m: dict(zip(targets, first[m] or [])) if targets else {} for m in METRICS}
    counts = rfm_values.agg(
        *[
            agg
            for m in METRICS
            for s in targets
            if cuts[m]
            for agg in (
                F.count_if(sv[m] < F.lit(cuts[m][s])).alias(f"b_{m}_{s}"),
                F.count_if(sv[m] == F.lit(cuts[m][s])).alias(f"a_{m}_{s}"),
            )
        ]
    ).first() if targets else None
    id_aggs, needed = [], {}
    for m in METRICS:
        for s in targets:
            if not cuts[m]:
                continue
            below, at = counts[f"b_{m}_{s}"], counts[f"a_{m}_{s}"]
            k = min(max(targets[s] - 1 - below, 0), at)
            needed[(m, s)] = (k, at)
            if 0 < k < at:
                q = (k - 0.5) / at
                ids = F.when(sv[m] == F.lit(cuts[m][s]), F.col("customer_id").cast("double"))
                id_aggs.append(F.percentile_approx(ids, q, accuracy).alias(f"i_{m}_{s}"))
    ids_row = rfm_values.agg(*id_aggs).first() if id_aggs else None
    scores = {}
    for m in METRICS:
        passed = F.lit(0)
        for s in targets:
            if not cuts[m]:
                continue
            v = F.lit(cuts[m][s])
            k, at = needed[(m, s)]
            if k <= 0:
                after = sv[m] >= v
            elif k >= at:
                after = sv[m] > v
            else:
                cut_id = ids_row[f"i_{m}_{s}"]
                after = (sv[m] > v) | ((sv[m] == v) & (F.col("customer_id").cast("double") > F.lit(cut_id)))
            passed = passed + after.cast("int")
        scores[f"{m}_score"] = (F.lit(1) + passed).cast("int")
    out = rfm_values.withColumns(scores)
    return out.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "recency_score",
        "frequency_score",
        "monetary_score",
        (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("int").alias("rfm_score"),
    )
