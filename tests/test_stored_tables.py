"""Stored tables give the same result however their input is batched, on rows made up for the test."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from enrichkit.plans import customers, profile_store, profiles, purchase_days
from enrichkit.sources.stored import last_run
from enrichkit.sources.tables import API_RESPONSES, PURCHASES, read_table
from tests.helpers import assert_same, rows

SALES = [(1, "ann", 5, "2026-01-01", "2026-01-01", "f1"), (2, "bob", None, "2026-01-02", "2026-01-02", "f2"),
         (1, "ann", 5, "2026-01-01", "2026-01-03", "f3"), (3, None, 7, "2026-01-03", "2026-01-03", "f3")]


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(SALES, "txn_id long, username string, amount int, txn_time string, landed_at string, batch_key string").select(
        "txn_id", "username", F.col("amount").cast("decimal(18,2)"), F.col("txn_time").cast("timestamp"),
        F.col("landed_at").cast("timestamp"), "batch_key")


def _files(root, day):
    return sorted(f for top, _, names in os.walk(f"{root}/days") if f"day={day}" in top for f in names)


def test_purchase_days_ignore_order_and_repeats(spark, sales, scratch):
    for root, order in ((f"{scratch}/a", ["f1", "f2", "f3"]), (f"{scratch}/b", ["f3", "f1", "f1", "f2"])):
        for key in order:
            before = _files(root, "2026-01-02")
            purchase_days.merge_purchases(spark, root, sales.where(F.col("batch_key") == key))
            assert key == "f2" or _files(root, "2026-01-02") == before
        assert sorted((str(r.day), r.txn_id, r.batch_key) for r in purchase_days.purchase_table(spark, root).collect()) == [
            ("2026-01-01", 1, "f1"), ("2026-01-02", 2, "f2"), ("2026-01-03", 3, "f3")]


def _responses(spark):
    """Made-up users whose details change, change back or stay, one damaged body and one without users."""
    body = lambda *users: json.dumps({"nationality": "US", "seed": "s", "results": [{"user": {"username": u, "email": e}} for u, e in users]})
    bodies = [body(("ann", "a"), ("bob", "x")), body(("ann", "a")), body(("ann", "b"), ("ann", "c"), (None, "n")), "<html>",
              body(("ann", "c"), ("cy", "z")), body(), body(("ann", "a"), ("bob", None))]
    table = [(i, "u", datetime(2026, 1, 1 + i // 2), 200, "json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(table, "response_id long, request_url string, fetched_at timestamp, http_status int, content_type string, body string")


@pytest.mark.parametrize("cuts", [[7], [3, 3, 4, 7]])
def test_profile_store_equals_a_rebuild(spark, scratch, cuts):
    responses, start = _responses(spark), 0
    for stop in cuts:  # a batch that starts where it stops is the one before, merged again
        profile_store.merge_bodies(spark, scratch, responses.where(F.col("response_id").between(start if start < stop else 0, stop - 1)))
        start = stop
    assert rows(profile_store.stored_history(spark, scratch)) == rows(profiles.profile_history(responses))
    assert rows(profile_store.stored_profiles(spark, scratch)) == rows(profiles.profile_upsert(responses))
    assert [r.response_id for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [3]


def test_unreadable_commits_are_no_empty_table(spark, tmp_path):
    assert last_run(spark, str(tmp_path / "none")) == -1
    (tmp_path / "t" / "commits").mkdir(parents=True)
    with pytest.raises(Exception):
        last_run(spark, str(tmp_path / "t"))


def test_changes_turn_the_earlier_table_into_the_later(spark):
    schema = "name string, total int, city string"
    earlier = spark.createDataFrame([("a", 1, None), ("b", 2, "x"), ("c", None, "y")], schema)
    later = spark.createDataFrame([("a", 1, None), ("b", 2, None), ("c", 3, "y"), ("d", None, None)], schema)
    got = {tuple(r) for r in customers.table_changes(earlier, later, "name", {"total": "old_total"}).collect()}
    assert got == {("changed", "b", 2, None, 2), ("changed", "c", 3, "y", None), ("added", "d", None, None, None)}


def test_changes_between_two_runs_match_reference_sql(spark, sf001):
    until = "2026-04-01 00:00:00"
    changes = customers.final_customers_changes(read_table(spark, sf001, API_RESPONSES), read_table(spark, sf001, PURCHASES), until)
    assert_same(changes, sf001, customers.FINAL_CUSTOMERS_CHANGES_SQL.replace("{until}", until))


def test_intermediates_stay_unless_all_outputs_are_valid(spark, sf001, monkeypatch):
    report, final = customers.run_validated(spark, sf001)
    left = lambda: sorted(os.listdir(os.path.dirname(final).removeprefix("file:")))
    assert {r.valid for r in report.collect()} == {True} and left() == ["final_customers"]
    # One snapshot loses its rows.
    monkeypatch.setattr(customers, "amount_totals", lambda purchases: purchases.select("username", F.lit(1).alias("total")).limit(0))
    report, final = customers.run_validated(spark, sf001)
    assert {r.output for r in report.where("not valid").collect()} == {"total_amount_data"} and len(left()) == 4
