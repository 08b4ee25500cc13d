"""Hand-worked edge cases: ties on the cutoff, a null invoice, a lower-case
'c' invoice, a later cancellation and a population of seven (not a
multiple of five)."""

import os

import pytest

from basketlens.operators.cleaning import clean_transactions
from basketlens.operators.features import churn_features
from basketlens.operators.rfm import reference_time, rfm_scores
from basketlens.sources import read_invoice_lines

# Made-up landed file in the export's own header spelling.
CSV = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country,loaded_at,source_file
1001,A1,Mug,2,2024-01-06 10:00:00,5.00,1.0,UK,2024-07-01 00:00:00,f1.csv
1001,B2,"Plate, blue",1,2024-01-06 10:00:00,10.00,1.0,UK,2024-07-01 00:00:00,f1.csv
1002,A1,Mug,4,2024-06-28 12:00:00,5.00,1.0,UK,2024-07-01 00:00:00,f1.csv
1003,A1,Mug,1,2024-03-31 12:00:00,40.00,2.0,France,2024-07-01 00:00:00,f1.csv
1004,C3,Lamp,1,2024-03-31 11:59:00,40.00,3.0,Spain,2024-07-01 00:00:00,f1.csv
1005,C3,Lamp,3,2024-03-30 12:00:00,2.50,4.0,Germany,2024-07-01 00:00:00,f1.csv
,B2,Plate,1,2024-06-27 18:00:00,10.00,5.0,UK,2024-07-01 00:00:00,f1.csv
c1006,A1,Mug,1,6/3/2024 9:00,5.00,6.0,UK,2024-07-01 00:00:00,f1.csv
1007,A1,Mug,10,2024-02-01 09:00:00,5.00,7,Netherlands,2024-07-01 00:00:00,f1.csv
C1008,A1,Mug,1,2024-06-30 09:00:00,5.00,1.0,UK,2024-07-01 00:00:00,f1.csv
1009,A1,Mug,1,2024-05-01 09:00:00,5.00,,UK,2024-07-01 00:00:00,f1.csv
1010,A1,Mug,-1,2024-05-01 09:00:00,5.00,2.0,France,2024-07-01 00:00:00,f1.csv
1011,A1,Mug,1,2024-05-01 09:00:00,0.00,3.0,Spain,2024-07-01 00:00:00,f1.csv
1012,A1,Mug,1,2024-05-01 09:00:00,NaN,4.0,Germany,2024-07-01 00:00:00,f1.csv
1007,A1,Mug,10,2024-02-01 09:00:00,5.00,7,Netherlands,2024-07-03 00:00:00,f1.csv
"""

# customer: recency, frequency, monetary, R, F, M, total, tenure, weekend, recent, prior, churned
EXPECTED = {
    1: (1, 2, 40.0, 1, 1, 1, 3, 175, 2 / 3, 20.0, 20.0, 0),
    2: (90, 1, 40.0, 3, 1, 2, 6, 90, 1.0, 40.0, 0.0, 0),
    3: (90, 1, 40.0, 4, 2, 3, 9, 90, 1.0, 0.0, 40.0, 0),
    4: (91, 1, 7.5, 5, 3, 5, 13, 91, 1.0, 0.0, 7.5, 1),
    5: (1, 0, 10.0, 1, 5, 4, 10, 1, 0.0, 10.0, 0.0, 0),
    6: (26, 1, 5.0, 2, 4, 5, 11, 26, 0.0, 5.0, 0.0, 0),
    7: (149, 1, 50.0, 5, 5, 1, 11, 149, 0.0, 0.0, 50.0, 1),
}


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    path = os.path.join(str(tmp_path_factory.mktemp("landed")), "lines.csv")
    with open(path, "w") as f:
        f.write(CSV)
    return clean_transactions(read_invoice_lines(spark, path))


def test_rows_kept(clean):
    # The last five sale rows are dropped, and the re-sent copy of 1007 too.
    assert clean.count() == 9


def test_reference_ignores_later_cancellation(spark, clean, tmp_path_factory):
    import datetime as dt

    from basketlens.operators.cleaning import latest_clean_sale, latest_countries, reference_frame_of_raw

    assert reference_time(clean) == dt.datetime(2024, 6, 29, 12, 0)
    # The window-free forms over the raw lines agree.
    path = os.path.join(str(tmp_path_factory.mktemp("landed2")), "lines.csv")
    with open(path, "w") as f:
        f.write(CSV)
    raw = read_invoice_lines(spark, path)
    assert latest_clean_sale(raw) == dt.datetime(2024, 6, 28, 12, 0)
    row = reference_frame_of_raw(raw).first()
    assert (row.reference_ts, row.trend_cutoff) == (dt.datetime(2024, 6, 29, 12, 0), dt.datetime(2024, 3, 31, 12, 0))
    countries = {r.customer_id: r.country for r in latest_countries(raw).collect()}
    assert countries == {1: "UK", 2: "France", 3: "Spain", 4: "Germany", 5: "UK", 6: "UK", 7: "Netherlands"}


def test_rfm_and_features(clean):
    scores = {r.customer_id: r for r in rfm_scores(clean).collect()}
    feats = {r.customer_id: r for r in churn_features(clean).collect()}
    assert set(scores) == set(EXPECTED)
    for cid, exp in EXPECTED.items():
        s, f = scores[cid], feats[cid]
        got = (
            s.recency, s.frequency, s.monetary, s.recency_score, s.frequency_score, s.monetary_score, s.rfm_score,
            f.tenure_days, f.weekend_ratio, f.recent_revenue, f.prior_revenue, f.is_churned,
        )
        assert got[:7] == exp[:7], cid
        assert got[7] == exp[7], cid
        assert got[8] == pytest.approx(exp[8]), cid
        assert got[9:] == exp[9:], cid
    # A customer whose only invoice number is missing has no orders: zero
    # divisors give 0, not an error.
    assert feats[5].avg_order_value == 0.0 and feats[5].avg_basket_size == 0.0


def test_missing_column_is_named(spark, tmp_path):
    path = os.path.join(str(tmp_path), "bad.csv")
    with open(path, "w") as f:
        f.write("Invoice,StockCode,Quantity\n1,A,1\n")
    with pytest.raises(ValueError, match="invoice_date"):
        read_invoice_lines(spark, path)
