"""Declared schemas of the landed tables and the header aliases accepted.

Nothing is inferred: raw files are read with these schemas, and a missing
column stops the job with an error that names it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw invoice lines as landed from the daily files.
INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# The eight columns that describe a sale; rows equal in all of them are
# copies of one line.
SALE_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)

# The previous year's export, with its alternative headers.
LEGACY_INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

# Header spellings seen in retail exports, mapped to the raw column names.
# Either set of headers (current or legacy, with or without spaces) is
# accepted.
HEADER_ALIASES = {
    "Invoice": "invoice",
    "InvoiceNo": "invoice",
    "invoice_no": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "UnitPrice": "price",
    "unit_price": "price",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Country": "country",
}

# The same spellings, mapped to the column names of the export.
EXPORT_ALIASES = {
    header: {"invoice": "invoice_no", "price": "unit_price"}.get(name, name)
    for header, name in {**HEADER_ALIASES, "invoice": "invoice", "price": "price"}.items()
    if header not in ("invoice_no", "unit_price")
}

# Clean sale lines, the common input of every customer-level job.
CLEAN_LINES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# The customer mart behind the retention dashboard.
CUSTOMER_MART = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("segment_label", T.StringType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("avg_order_value", T.DoubleType()),
    ]
)

# Churn predictions on held-out customers, one set per model.
SCORED_ROWS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
    ]
)

# Feature importances of fitted tree models.
IMPORTANCES = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
    ]
)
