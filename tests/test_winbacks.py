"""Tables that the line stream keeps: win-backs, corrected by late lines."""

import datetime as dt

from basketlens.sources.schemas import INVOICE_LINES
from basketlens.streaming import pipeline

DAY = dt.datetime(2024, 1, 10, 9)


def lines(spark, load_day, *sales):
    """Made-up invoice lines: customer, day of the sale, price."""
    rows = [
        {
            "invoice": f"{customer}-{day}",
            "stock_code": "1",
            "description": "cup",
            "quantity": 2,
            "invoice_date": str(DAY + dt.timedelta(days=day)),
            "price": price,
            "customer_id": str(customer),
            "country": None,
            "loaded_at": DAY + dt.timedelta(days=load_day),
            "source_file": f"{load_day}.csv",
        }
        for customer, day, price in sales
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in INVOICE_LINES) for r in rows], INVOICE_LINES)


def found(spark, root):
    return {(r[0], (r[1] - DAY).days, (r[2] - DAY).days, r[3], r[4]) for r in pipeline.winbacks(spark, root).collect()}


def test_late_lines_correct_winbacks(spark, tmp_path):
    root = str(tmp_path)
    first = lines(spark, 201, (1, 0, 1.0), (1, 91, 2.0), (1, 91, 3.0), (2, 0, 1.0), (2, 90, 1.0), (3, 200, 1.0))
    pipeline.process_batch(first, 0, root)
    assert found(spark, root) == {(1, 91, 0, 91, 10.0)}
    # Customer 1 bought in between after all; customer 3 had bought long before.
    late = lines(spark, 202, (1, 50, 1.0), (3, 10, 1.0))
    pipeline.process_batch(late, 1, root)
    assert found(spark, root) == {(3, 200, 10, 190, 2.0)}
    # More of the same purchase, after a compaction and processed twice.
    more = lines(spark, 203, (3, 200, 7.0))
    pipeline.process_batch(more, 2, root)
    pipeline.compact(spark, root)
    pipeline.process_batch(more, 2, root)
    assert found(spark, root) == {(3, 200, 10, 190, 16.0)}


def test_kept_rows_stay_in_place_when_read(spark, tmp_path):
    root = str(tmp_path)
    for batch in range(2):
        pipeline.process_batch(lines(spark, 201 + batch, (1, batch, 1.0)), batch, root)
    kept = pipeline.clean_lines_table(spark, root)
    assert kept.count() == 2
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
