"""Generic operators: flatten, explode, replace/drop, left enrich, keyed aggregates."""

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from enrichkit.functions.keys import strip_digits
from enrichkit.operators.aggregates import count_by_key, sum_by_key
from enrichkit.operators.joins import left_enrich
from enrichkit.operators.nested import drop_columns, explode_records, flatten_fields, replace_column


def test_flatten_names_by_last_key_and_rejects_collisions(spark):
    df = spark.createDataFrame([((("Oslo", "1"), ("Ann",)),)],
                               "u struct<loc: struct<city: string, zip: string>, name: struct<first: string>>")
    out = flatten_fields(df, ["u.loc.city", "u.name.first"])
    assert out.columns == ["city", "first"] and tuple(out.first()) == ("Oslo", "Ann")
    with pytest.raises(ValueError):
        flatten_fields(df, ["u.loc.zip", "u.loc.zip"])
    with pytest.raises(AnalysisException):
        flatten_fields(df, ["u.loc.country"]).columns


def test_explode_keeps_null_elements_and_drops_empty_arrays(spark):
    df = spark.createDataFrame([(1, [1, None]), (2, []), (3, None)], "id int, xs array<int>")
    got = sorted(((r["id"], r["xs"]) for r in explode_records(df, "xs").collect()), key=str)
    assert got == [(1, 1), (1, None)]
    pos = sorted(tuple(r) for r in explode_records(df, "xs", position="i").select("id", "i").collect())
    assert pos == [(1, 0), (1, 1)]


def test_replace_and_drop(spark):
    df = spark.createDataFrame([("ann12", "x")], "username string, other string")
    out = drop_columns(replace_column(df, "username", strip_digits("username")), "other", "missing")
    assert out.columns == ["username"] and out.first()[0] == "ann"


def test_left_enrich_rules(spark):
    base = spark.createDataFrame([("ann",), ("Ann",), (None,), ("bob",)], "username string")
    counts = spark.createDataFrame([("ann", 2), ("ann", 3), (None, 9)], "username string, cnt long")
    totals = spark.createDataFrame([("bob", 5)], "username string, total int")
    got = sorted((tuple(r) for r in left_enrich(base, [counts, totals], "username").collect()), key=str)
    # duplicate right keys multiply rows; NULL keys and other cases never match
    assert got == sorted([("ann", 2, None), ("ann", 3, None), ("Ann", None, None),
                          (None, None, None), ("bob", None, 5)], key=str)


def test_keyed_aggregates(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, Decimal("1.50"))],
                               "k string, v decimal(18,2)")
    assert {tuple(r) for r in count_by_key(df, ["k"], "v", "n").collect()} == {("a", 0), (None, 1)}
    sums = {r[0]: r[1] for r in sum_by_key(df, ["k"], "v", "s").collect()}
    assert sums["a"] is None and float(sums[None]) == 1.5
    assert dict(sum_by_key(df, ["k"], "v", "s").dtypes)["s"] == "decimal(28,2)"
