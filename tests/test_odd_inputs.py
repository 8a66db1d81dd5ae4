"""Rows that real files and services send now and then, made up for the test."""

import pytest

from enrichkit.functions.json_text import object_shaped
from enrichkit.operators.components import connected_components
from enrichkit.plans.raw_files import classify_lines
from enrichkit.plans.visits import approx_distinct_visitors_per_site
from enrichkit.sources.http import _fetch_one
from enrichkit.sources.snapshot import write_snapshot


def test_long_chain_is_one_group(spark):
    nodes = spark.range(2000).selectExpr("md5(string(id)) AS node")
    edges = spark.range(1999).selectExpr("md5(string(id)) AS src", "md5(string(id + 1)) AS dst")
    assert connected_components(nodes, edges).select("component").distinct().count() == 1


def test_long_quoted_field_and_empty_first_field(spark):
    long_name = "a" * 100_000
    lines = [f'1,"{long_name}",5.00,2026-01-05T10:11:12Z', ",ann,5.00,2026-01-05T10:11:12Z", '2,"a ""b"" c",1,']
    rows = spark.createDataFrame([("x.csv", i + 2, line) for i, line in enumerate(lines)], "file_key string, line_no int, line string")
    got = {r.line_no: (r.reason, r.username) for r in classify_lines(rows).collect()}
    assert got == {2: (None, long_name), 3: ("bad_txn_id", "ann"), 4: (None, 'a "b" c')}


@pytest.mark.parametrize("text, valid", [
    ('{"a": 1}', True), (' {"a": {"b": []}}\n', True), ('{"a": 1} {"a": 2}', False), ('{"a": 1}}', False),
    ('{"a": 1} xx {}', False), ('{"a": 1},{"a": 2}', False), ('{"a": 1}] [{"a": 2}', False), ("[1]", False)])
def test_only_one_object_is_valid(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(object_shaped("t")).first()[0] is valid


def test_empty_name_counts_as_a_visitor(spark):
    visits = spark.createDataFrame([("s", "")], "site string, username string")
    assert round(approx_distinct_visitors_per_site(visits).first()["approx_visitors"]) == 1


def test_malformed_url_is_recorded():
    assert _fetch_one("http://localhost/a b", 1, 0, 0)[3].startswith("InvalidURL")


@pytest.mark.parametrize("other", ["file:///a/x", "/a//x", "/a/./x", "file:/a/x/", "/a/x/part"])
def test_snapshot_never_replaces_its_input(spark, other):
    with pytest.raises(ValueError):
        write_snapshot(spark.range(1), "/a/x", reads=[other])
