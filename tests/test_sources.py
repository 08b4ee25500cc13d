"""Readers accept either header set and name missing columns."""

import os

import pytest

from basketlens.operators.cleaning import clean_legacy_lines
from basketlens.sources import MissingColumnsError, read_legacy_export


def test_legacy_csv_with_alternative_headers(spark, tmp_path):
    # Made-up export rows in the older header spelling.
    path = os.path.join(str(tmp_path), "export.csv")
    with open(path, "w") as f:
        f.write(
            "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
            "500001,A1,Mug,2,12/1/2021 8:26,2.55,17850.0,United Kingdom\n"
            "C500002,A1,Mug,-1,12/1/2021 9:00,2.55,17850.0,United Kingdom\n"
            "500003,B2,Plate,1,12/2/2021 10:15,3.00,,France\n"
            "500004,B2,Plate,1,12/2/2021 10:15,3.00,17851.5,France\n"
        )
    legacy = read_legacy_export(spark, path)
    rows = clean_legacy_lines(legacy).collect()
    assert [(r.invoice_no, r.customer_id, r.revenue) for r in rows] == [("500001", 17850, 5.1)]
    assert rows[0].loaded_at is None and rows[0].source_file is None


def test_missing_legacy_column_is_named(spark, tmp_path):
    path = os.path.join(str(tmp_path), "bad.csv")
    with open(path, "w") as f:
        f.write("InvoiceNo,StockCode,Quantity,InvoiceDate,UnitPrice,CustomerID\n1,A,1,12/1/2021 8:26,1.0,1.0\n")
    with pytest.raises(MissingColumnsError, match="description, country"):
        read_legacy_export(spark, path)
