"""Numbers in text fields keep their spelling, on documents and lines made up for the test."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from enrichkit.functions.json_text import exact_numbers, without_strings_at
from enrichkit.operators.json_paths import json_path_survey
from enrichkit.plans.profiles import customer_profiles
from enrichkit.plans.raw_files import classify_lines


@pytest.mark.parametrize("text,want", [
    ('{"a":1,"b": 2}', '{"a":1,"b": 2}'),
    ('{"a": -0, "b":[1.50,2e5], "c 1.5":"7.50"}', '{"a": "-0", "b":["1.50","2e5"], "c 1.5":"7.50"}'),
    ('{"a":"\\\\","b":1.0,"c":"\\"d\\":1.0"}', '{"a":"\\\\","b":"1.0","c":"\\"d\\":1.0"}'),
    (None, None),
])
def test_numbers_become_strings_only_where_needed(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(exact_numbers("t")).first()[0] == want


def test_long_strings_are_no_trouble(spark):
    text = json.dumps({"dob": 'x\\"' * 200_000, "n": 1.5})
    row = spark.createDataFrame([(text,)], "t string").select(exact_numbers("t"), without_strings_at("t", ["dob"])).first()
    assert json.loads(row[0])["n"] == "1.5" and json.loads(row[1]) == {"dob": None, "n": 1.5}


def test_profiles_keep_number_text_and_take_no_string_for_a_whole_number(spark):
    user = lambda zip_code, dob: f'{{"user": {{"username": "a", "dob": {dob}, "location": {{"zip": {zip_code}}}}}}}'
    users = [("38015.50", "123"), ("1e5", '"123"'), ("38015", "1.0"), ('"x \\"dob\\": \\"1\\""', "null")]
    body = f'{{"seed": 7.10, "results": [{", ".join(user(*u) for u in users)}]}}'
    table = spark.createDataFrame([(1, body), (2, '{"seed": 01}'), (3, '{"results": [{"user": {"username": "b", "location": 1.0, "dob": 5}}]}')],
                                  "response_id long, body string")
    got = {(r.seed, r.username, r.zip, r.dob) for r in customer_profiles(table).collect()}
    assert got == {("7.10", "a", "38015.50", 123), ("7.10", "a", "1e5", None), ("7.10", "a", "38015", None),
                   ("7.10", "a", 'x "dob": "1"', None), (None, "b", None, 5)}


def test_large_amounts_in_lines_are_good(spark):
    lines = [("a.json", i, f'{{"txn_id": 1, "username": "u", "amount": {a}, "txn_time": null}}') for i, a in
             enumerate(["12345678.90", "10.50", "-0.5", "1.005", '"7.25"'])]
    got = [(r.amount, r.reason) for r in classify_lines(spark.createDataFrame(lines, "file_key string, line_no int, line string")).orderBy("line_no").collect()]
    assert got == [(Decimal("12345678.90"), None), (Decimal("10.50"), None), (Decimal("-0.50"), None), (None, "bad_amount"), (Decimal("7.25"), None)]


def test_half_a_surrogate_pair_in_a_key(spark):
    docs = spark.createDataFrame([(1, '{"\\ud800": 1, "\\ud801": 2}')], "id long, body string")
    assert {tuple(r) for r in json_path_survey(docs, "id", "body").collect()} == {("", "object", 1, 1), ("?", "integer", 1, 2)}
