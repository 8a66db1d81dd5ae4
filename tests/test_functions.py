from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from enrichkit.functions.keys import loose_key, strip_digits
from enrichkit.functions.numeric import truncate_to_int
from enrichkit.functions.timeparse import parse_utc_seconds, utc_date


def test_strip_digits(spark):
    df = spark.createDataFrame([("a1b22",), ("123",), (None,), ("Ann 7",), ("x٣٤",)], "s string")
    got = [r[0] for r in df.select(strip_digits("s")).collect()]
    assert got == ["ab", "", None, "Ann ", "x٣٤"]


def test_loose_key(spark):
    df = spark.createDataFrame([(" Ann ",), ("bob",)], "s string")
    assert [r[0] for r in df.select(loose_key("s")).collect()] == ["ann", "bob"]


@pytest.mark.parametrize("mode,expected", [
    ("wrap", [10, -10, -1294967296, None, 2147483647, -2147483648]),
    ("null", [10, -10, None, None, 2147483647, -2147483648]),
])
def test_truncate_exact(spark, mode, expected):
    vals = [Decimal("10.90"), Decimal("-10.90"), Decimal("3000000000.00"), None,
            Decimal("2147483647.99"), Decimal("-2147483648.50")]
    df = spark.createDataFrame([(v,) for v in vals], "x decimal(28,2)")
    got = [r[0] for r in df.select(truncate_to_int("x", mode)).collect()]
    assert got == expected


def test_truncate_error_raises(spark):
    df = spark.createDataFrame([(Decimal("3000000000.00"),)], "x decimal(28,2)")
    with pytest.raises(Exception):
        df.select(truncate_to_int("x", "error")).collect()
    ok = spark.createDataFrame([(Decimal("10.9"),), (None,)], "x decimal(28,2)")
    assert [r[0] for r in ok.select(truncate_to_int("x", "error")).collect()] == [10, None]


def test_truncate_legacy_double(spark):
    df = spark.createDataFrame([(10.9,), (3e9,), (float("nan"),), (None,), (-3e9,)], "x double")
    got = [r[0] for r in df.select(truncate_to_int("x", "legacy", floating=True)).collect()]
    assert got == [10, 2147483647, 0, None, -2147483648]


def test_truncate_legacy_long_wraps(spark):
    df = spark.createDataFrame([(3000000000,)], "x long")
    assert df.select(truncate_to_int("x", "legacy")).first()[0] == -1294967296


def test_parse_times(spark):
    df = spark.createDataFrame([("2026-01-05T10:11:12Z",), ("2026-01-05 10:11:12",), ("2026-02-30 10:11:12",),
                                ("2026-01-05T10:11",), (None,)], "s string")
    got = df.select(F.unix_micros(parse_utc_seconds("s"))).collect()
    assert got[0][0] == got[1][0] == 1767607872000000
    assert [r[0] for r in got[2:]] == [None, None, None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(1767657599000000,)], "m long").select(F.timestamp_micros("m").alias("t"))
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert str(df.select(utc_date("t")).first()[0]) == "2026-01-05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
