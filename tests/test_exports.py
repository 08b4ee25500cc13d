"""Reading a CSV export on its own, and scoring with a model saved earlier.
The export rows are made up for these tests."""

import csv
import os

import pytest
from basketlens.operators.cleaning import flag_redelivered
from basketlens.plans import jobs
from basketlens.sources import MissingColumnsError, read_export_records, read_legacy_export, table_path

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


def write_csv(folder, rows, header=HEADER, name="export.csv"):
    path = os.path.join(str(folder), name)
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return path


def test_records_with_line_breaks_and_quotes(spark, tmp_path):
    rows = [
        ["1", "A1", ' Mug\n"large", blue ', "2", "12/1/2021 8:26", "2.5", "14530.0", "Ísland"],
        ["2", "A2", 'ends in "quotes"', "ten", "12/1/2021 8:26", "", "TEST", ""],
        ["3", "A3", "", "1.5", "12/1/2021 8:26", "1", "14530.5", "\n"],
        ["4", "A4", "a\r\nb\n\n", "3.0", "12/1/2021 8:26", "1", "", "France"],
    ]
    path = write_csv(tmp_path, rows)
    got = sorted(tuple(r) for r in read_export_records(spark, path).collect())
    assert got == [
        ("1", "A1", rows[0][2], 2, "12/1/2021 8:26", 2.5, 14530, "Ísland", None),
        ("2", "A2", rows[1][2], None, "12/1/2021 8:26", None, None, None, "ten"),
        ("3", "A3", None, None, "12/1/2021 8:26", 1.0, None, "\n", "1.5"),
        ("4", "A4", "a\nb\n\n", 3, "12/1/2021 8:26", 1.0, None, "France", None),
    ]
    assert read_legacy_export(spark, path).count() == 4
    result = jobs.quoted_export(spark, path, str(tmp_path / "out"))
    assert result.count() == 4
    assert spark.read.parquet(str(tmp_path / "out" / "read_report")).first().asDict() == {"records": 4, "quarantined": 2}
    assert {r.invoice_no for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()} == {"2", "3"}


def test_ragged_records_are_kept(spark, tmp_path):
    rows = [["1", "A1", "Mug", "2"], ["2", "A1", "Mug", "2", "12/1/2021 8:26", "2.5", "14530", "France", "more"]]
    got = {r.invoice_no: r.unreadable for r in read_export_records(spark, write_csv(tmp_path, rows)).collect()}
    assert got.keys() == {"1", "2"} and all(got.values())
    with pytest.raises(MissingColumnsError, match="country"):
        read_export_records(spark, write_csv(tmp_path, [], HEADER[:-1], "short.csv"))


@pytest.mark.parametrize("header", [HEADER, ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]])
def test_an_export_file_gives_the_scores_of_its_table(spark, data_dir, tmp_path, header):
    base = os.path.join(data_dir, "sf0.001")
    table = spark.read.parquet(table_path(base, "legacy_invoice_lines")).toPandas()
    rows = table.astype(object).where(table.notna(), "").values.tolist()
    rows.append(["9", "A", "Mug", 1, "12/9/2022 8:00", 1.0, "TEST", "France"])  # names no customer
    out = str(tmp_path / "out")
    got = jobs.export_rfm(spark, write_csv(tmp_path, rows, header), out).collect()
    assert sorted(got) == sorted(jobs.export_file_rfm(spark, base).collect())
    assert {r["metric"]: r["count"] for r in spark.read.parquet(out + "/rfm_summary").collect()} == dict.fromkeys(("recency", "frequency", "monetary"), len(got))
    assert spark.read.parquet(out + "/raw_profile").count() == spark.read.parquet(out + "/clean_profile").count() == 1


def test_resent_sale_without_an_invoice_number(spark, data_dir):
    lines = jobs.raw_lines(spark, os.path.join(data_dir, "sf0.001")).limit(1).selectExpr("* EXCEPT (invoice)", "CAST(NULL AS string) AS invoice")
    again = lines.union(lines.selectExpr("* EXCEPT (loaded_at, source_file, invoice)", "loaded_at + INTERVAL 1 DAY", "source_file", "invoice"))
    assert [r.redelivered for r in flag_redelivered(again).orderBy("loaded_at").collect()] == [False, True]
