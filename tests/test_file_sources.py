"""Typed CSV / JSON-lines readers: exact round trips of the purchases columns."""

from enrichkit.sources.files import TRANSACTION_SCHEMA, scan_csv, scan_json
from enrichkit.sources.tables import PURCHASES, read_table
from tests.helpers import rows

FMT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _txns(spark, folder):
    return read_table(spark, folder, PURCHASES).select(*TRANSACTION_SCHEMA.fieldNames())


def test_csv_round_trip(spark, sf001, scratch):
    txns = _txns(spark, sf001)
    (txns.write.option("header", "true").option("timestampFormat", FMT)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(f"{scratch}/csv"))
    back = scan_csv(spark, f"{scratch}/csv")
    assert back.schema == TRANSACTION_SCHEMA
    assert rows(back) == rows(txns)


def test_json_round_trip(spark, sf001, scratch):
    txns = _txns(spark, sf001)
    txns.write.option("timestampFormat", FMT).json(f"{scratch}/json")
    back = scan_json(spark, f"{scratch}/json")
    assert rows(back) == rows(txns)
