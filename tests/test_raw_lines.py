"""Classification of raw transaction file lines (all lines made up for the test)."""

from datetime import datetime, timezone
from decimal import Decimal

from enrichkit.plans.raw_files import (amount_totals_from_files, classify_lines,
                                       ingest_transaction_files, validate_transaction_files)

CSV = "src/raw/dt=2026-01-05/a.csv"
JSN = "src/raw/dt=2026-01-05/b.json"
LINES = [
    (CSV, 1, "TXN_ID,Username,Amount,Txn_Time"),
    (CSV, 2, "1,ann,10.50,2026-01-05T10:11:12Z"),
    (CSV, 3, '2,"O""Neil, Jr",-3,2026-01-05 10:11:12'),
    (CSV, 4, "3,,,"),
    (CSV, 5, "   "),
    (CSV, 6, "4,bob,1.5"),
    (CSV, 7, '5,"unclosed,1.00,2026-01-05T10:11:12Z'),
    (CSV, 8, "x6,bob,1.00,2026-01-05T10:11:12Z"),
    (CSV, 9, "7,bob,n/a,2026-01-05T10:11:12Z"),
    (CSV, 10, '8,bob,"12,50",2026-01-05T10:11:12Z'),
    (CSV, 11, "9,bob,1.234,2026-01-05T10:11:12Z"),
    (CSV, 12, "10,bob,1.00,2026-01-05T10:11"),
    (JSN, 1, '{"txn_id": 11, "username": "cy", "amount": 19.0, "txn_time": "2026-01-05T10:11:12Z", "channel": "web"}'),
    (JSN, 2, '{"txn_id": 12, "amount": "7.61", "txn_time": null}'),
    (JSN, 3, '{"txn_id": 13, "username": "cy", "amount": '),
    (JSN, 4, '{"txn_id": 14, "username": null, "amount": "n/a"}'),
    (JSN, 5, ""),
    (JSN, 6, '[{"txn_id": 15}]'),
    (JSN, 7, '{"username": "cy"}'),
    (JSN, 8, '{"txn_id": 16, "txn_time": "05/01/2026"}'),
]


def lines(spark):
    return spark.createDataFrame(LINES, "file_key string, line_no int, line string")


def test_good_rows(spark):
    good = {(r["file_key"], r["line_no"]): r for r in ingest_transaction_files(lines(spark)).collect()}
    assert sorted(k[1] for k in good if k[0] == CSV) == [2, 3, 4]
    assert sorted(k[1] for k in good if k[0] == JSN) == [1, 2]
    r = good[(CSV, 3)]
    assert r["username"] == 'O"Neil, Jr' and r["amount"] == Decimal("-3.00")
    assert r["txn_time"].replace(tzinfo=timezone.utc) == datetime(2026, 1, 5, 10, 11, 12, tzinfo=timezone.utc)
    assert good[(CSV, 4)]["username"] is None and good[(CSV, 4)]["amount"] is None
    assert good[(JSN, 1)]["amount"] == Decimal("19.00") and good[(JSN, 2)]["username"] is None


def test_empty_json_user_name_is_kept(spark):
    line = '{"txn_id": 1, "username": "", "amount": "", "txn_time": ""}'
    rows = spark.createDataFrame([(JSN, 1, line)], "file_key string, line_no int, line string")
    r = ingest_transaction_files(rows).first()
    assert (r["username"], r["amount"], r["txn_time"]) == ("", None, None)


def test_bad_lines_and_reasons(spark):
    bad = {(r["file_key"], r["line_no"]): r["reason"] for r in validate_transaction_files(lines(spark)).collect()}
    assert bad == {
        (CSV, 5): "empty", (CSV, 6): "malformed", (CSV, 7): "malformed", (CSV, 8): "bad_txn_id",
        (CSV, 9): "bad_amount", (CSV, 10): "bad_amount", (CSV, 11): "bad_amount", (CSV, 12): "bad_time",
        (JSN, 3): "malformed", (JSN, 4): "bad_amount", (JSN, 5): "empty", (JSN, 6): "malformed",
        (JSN, 7): "bad_txn_id", (JSN, 8): "bad_time",
    }


def test_partition_law(spark):
    df = lines(spark)
    n_good = ingest_transaction_files(df).count()
    n_bad = validate_transaction_files(df).count()
    headers = sum(1 for k, n, _ in LINES if k.endswith(".csv") and n == 1)
    assert n_good + n_bad + headers == len(LINES)
    assert classify_lines(df).count() == n_good + n_bad


def test_totals_from_files(spark):
    totals = {r[0]: r[1] for r in amount_totals_from_files(lines(spark)).collect()}
    assert totals == {"ann": 10, 'O"Neil, Jr': -3, None: 7, "cy": 19}
