"""What customers buy together, what to offer them next, and which sale a
cancelled item reverses."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import MONEY_SUM, customer_id_from_text, parse_invoice_ts
from basketlens.operators.cleaning import flag_redelivered, has_bad_price, is_cancelled, is_non_positive
from basketlens.operators.rfm import exact_revenue
from basketlens.session import written

_DAY = 86_400_000_000  # microseconds


def bought_together(clean: DataFrame, least_percent: int = 1) -> DataFrame:
    """Every ordered pair of products that at least ``least_percent`` of all
    invoices hold, with how often the second goes with the first.

    Codes that don't start with a digit are services and left out. Both
    products of such a pair are themselves in that many invoices, so rarer
    ones go first. An invoice's list then has at most as many products as are
    frequent, however long the invoice, and counts of pairs are summed within
    each task before they are shuffled.
    """
    items = clean.filter(F.col("stock_code").rlike("^[0-9]")).select("invoice_no", "stock_code").distinct()
    items = written(items)
    total = items.select("invoice_no").distinct().count()
    frequent = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") * 100 >= total * least_percent)
    frequent = written(frequent)
    baskets = items.join(frequent, "stock_code", "left_semi").groupBy("invoice_no").agg(F.collect_set("stock_code").alias("codes"))
    pairs = (
        baskets.select("codes", F.explode("codes").alias("stock_code"))
        .select("stock_code", F.explode("codes").alias("other_code"))
        .filter(F.col("stock_code") < F.col("other_code"))
        .groupBy("stock_code", "other_code")
        .agg(F.count(F.lit(1)).alias("invoices"))
        .filter(F.col("invoices") * 100 >= total * least_percent)
    )
    both = F.array(
        F.struct("stock_code", "other_code", "invoices"),
        F.struct(F.col("other_code").alias("stock_code"), F.col("stock_code").alias("other_code"), "invoices"),
    )
    other = frequent.select(F.col("stock_code").alias("other_code"), F.col("n").alias("n_other"))
    return (
        pairs.select(F.inline(both))
        .join(frequent, "stock_code")
        .join(other, "other_code")
        .select(
            "stock_code",
            "other_code",
            "invoices",
            (F.col("invoices") / F.col("n")).alias("confidence"),
            (F.col("invoices").cast("double") * total / (F.col("n").cast("double") * F.col("n_other"))).alias("lift"),
        )
    )


def cross_sell_offers(clean: DataFrame, customers: DataFrame, pairs: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` products for each of ``customers`` that they never
    bought but that go with what they bought (``pairs`` of
    ``bought_together``), the surest first."""
    bought = written(clean.join(customers.select("customer_id"), "customer_id", "left_semi").select("customer_id", "stock_code").distinct())
    # The least (-confidence, code) is the highest confidence, then the smallest code.
    best = F.min(F.struct((-F.col("confidence")).alias("minus"), F.col("stock_code").alias("because_of"))).alias("best")
    offers = (
        bought.join(written(pairs.select("stock_code", "other_code", "confidence")), "stock_code")
        .groupBy("customer_id", F.col("other_code").alias("stock_code"))
        .agg(best)
        .join(bought, ["customer_id", "stock_code"], "left_anti")
    )
    order = Window.partitionBy("customer_id").orderBy("best.minus", "stock_code")
    return (
        offers.withColumn("position", F.row_number().over(order))
        .filter(F.col("position") <= most)
        .select("customer_id", "position", "stock_code", "best.because_of", (-F.col("best.minus")).alias("strength"))
    )


def _latest_sales(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each cancelled item, the latest sale before it of at least its
    quantity. Items come ordered by customer, product and time.

    A sale hides all earlier ones of no greater quantity. Those not hidden
    have falling quantities, so the wanted one is found by bisection, and they
    are all that is kept of a product's sales.
    """
    key, sizes, sales = None, [], []
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False):
            if key != (row.customer_id, row.stock_code):
                key, sizes, sales = (row.customer_id, row.stock_code), [], []
            if row.cancelled:
                at = bisect_right(sizes, -row.quantity) - 1
                invoice, value, sold = sales[at] if at >= 0 else (None, None, None)
                days = None if sold is None else (row.at - sold) // _DAY
                found.append((row.invoice, row.customer_id, row.stock_code, row.quantity, row.value, invoice, value, days))
            else:
                while sizes and -sizes[-1] <= row.quantity:
                    sizes.pop()
                    sales.pop()
                sizes.append(-row.quantity)
                sales.append((row.invoice, row.value, row.at))
        columns = ["cancellation", "customer_id", "stock_code", "cancelled_quantity", "cancelled_value", "sale_invoice", "sale_value", "days_after"]
        yield pd.DataFrame(found, columns=columns).astype({"days_after": "Int64"})


def cancellation_matches(raw: DataFrame) -> DataFrame:
    """The sale each cancelled item most likely reverses: the customer's
    latest earlier one of the same product and at least its quantity (equal
    times: the greatest invoice). Without one the sale's columns are null."""
    cancelled = is_cancelled("invoice")
    right_sign = F.when(cancelled, F.col("quantity") < 0).otherwise(~is_non_positive("quantity"))
    customer = customer_id_from_text("customer_id")
    lines = flag_redelivered(raw.filter(customer.isNotNull() & right_sign & ~has_bad_price("price"))).filter(~F.col("redelivered"))
    quantity = F.abs("quantity")
    items = (
        lines.withColumns({"_size": quantity, "_customer": customer, "_ts": parse_invoice_ts("invoice_date")})
        .groupBy("invoice", F.col("_customer").alias("customer_id"), "stock_code")
        .agg(
            F.sum("_size").alias("quantity"),
            F.sum(exact_revenue("_size", "price")).cast("double").alias("value"),
            F.unix_micros(F.min("_ts").cast("timestamp")).alias("at"),
        )
        .withColumn("cancelled", cancelled)
    )
    # At equal times cancellations come first: their sale must be earlier.
    ordered = items.repartition("customer_id", "stock_code").sortWithinPartitions(
        "customer_id", "stock_code", "at", F.desc("cancelled"), "invoice"
    )
    return ordered.mapInPandas(
        _latest_sales,
        "cancellation string, customer_id bigint, stock_code string, cancelled_quantity bigint, cancelled_value double, "
        "sale_invoice string, sale_value double, days_after bigint",
    )


def remaining_sales(clean: DataFrame, matches: DataFrame) -> DataFrame:
    """Sold items that customers kept, a row per invoice, customer and
    product: ``revenue`` is what is left of its value and ``invoice_ts`` its
    latest sale time.

    An item loses the quantity and value of every cancellation that reverses it
    (``cancellation_matches``), and is gone if no quantity is left.
    """
    key = ["invoice_no", "customer_id", "stock_code"]
    items = clean.groupBy(*key).agg(
        F.sum("quantity").alias("_sold"), F.sum(exact_revenue()).alias("_value"), F.max("invoice_ts").alias("invoice_ts")
    )
    returned = matches.filter(F.col("sale_invoice").isNotNull()).groupBy(F.col("sale_invoice").alias("invoice_no"), "customer_id", "stock_code")
    back = written(returned.agg(F.sum("cancelled_quantity").alias("_back"), F.sum(F.col("cancelled_value").cast(MONEY_SUM)).alias("_back_value")))
    left = items.join(back, key, "left").filter(F.col("_sold") > F.coalesce("_back", F.lit(0)))
    value = F.greatest(F.col("_value") - F.coalesce("_back_value", F.lit(0)), F.lit(0))
    return left.select(*key, "invoice_ts", value.cast(MONEY_SUM).alias("revenue"))
