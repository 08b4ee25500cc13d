"""Sources: declared schemas and readers for landed tables (Parquet or CSV)."""

from basketlens.sources.readers import (
    MissingColumnsError,
    conform,
    read_customer_mart,
    read_export_records,
    read_importances,
    read_invoice_lines,
    read_legacy_export,
    read_scored_rows,
    table_path,
)

__all__ = [
    "MissingColumnsError",
    "conform",
    "read_customer_mart",
    "read_export_records",
    "read_importances",
    "read_invoice_lines",
    "read_legacy_export",
    "read_scored_rows",
    "table_path",
]
