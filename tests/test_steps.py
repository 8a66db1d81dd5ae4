"""Steps that persist results: snapshots, quarantine, upserts, history merges, launches."""

from pyspark.sql import functions as F

from enrichkit.plans import profiles, spend, uploads, visits
from enrichkit.sources.tables import API_RESPONSES, PURCHASES, UPLOAD_EVENTS, read_table
from tests.helpers import rows


def _halves(spark, folder):
    responses = read_table(spark, folder, API_RESPONSES)
    cut = responses.select(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
    early = responses.where(F.unix_micros("fetched_at") <= cut)
    late = responses.where(F.unix_micros("fetched_at") > cut)
    return responses, early, late


def test_profiles_snapshot_and_quarantine(spark, sf01, scratch):
    responses = read_table(spark, sf01, API_RESPONSES)
    profiles.customer_profiles_snapshot(responses, f"{scratch}/p", f"{scratch}/q")
    assert rows(spark.read.parquet(f"{scratch}/p")) == rows(profiles.customer_profiles(responses))
    quarantined = {r["response_id"] for r in spark.read.parquet(f"{scratch}/q").collect()}
    invalid = {r["response_id"] for r in profiles.parse_api_documents(responses).where("not valid").collect()}
    assert quarantined == invalid and quarantined


def test_upsert_in_batches_equals_all_at_once(spark, sf01, scratch):
    responses, early, late = _halves(spark, sf01)
    profiles.upsert_profiles(spark, None, early, f"{scratch}/v1")
    profiles.upsert_profiles(spark, f"{scratch}/v1", late, f"{scratch}/v2")
    profiles.upsert_profiles(spark, f"{scratch}/v2", late, f"{scratch}/v3")
    want = rows(profiles.profile_upsert(responses))
    cols = profiles.PROFILE_COLUMNS + ["response_id", "fetched_at"]
    assert rows(spark.read.parquet(f"{scratch}/v2").select(*cols)) == want
    assert rows(spark.read.parquet(f"{scratch}/v3").select(*cols)) == want


def test_totals_snapshot_from_each_format(spark, sf001, scratch):
    txns = read_table(spark, sf001, PURCHASES).select("txn_id", "username", "amount", "txn_time")
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    txns.write.parquet(f"{scratch}/in_parquet")
    (txns.write.option("header", "true").option("timestampFormat", fmt)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(f"{scratch}/in_csv"))
    txns.write.option("timestampFormat", fmt).json(f"{scratch}/in_json")
    want = rows(spend.amount_totals(txns))
    for f in ("parquet", "csv", "json"):
        spend.amount_totals_snapshot(spark, f"{scratch}/in_{f}", f"{scratch}/out_{f}", f)
        assert rows(spark.read.parquet(f"{scratch}/out_{f}")) == want


def test_site_counts_snapshot_from_warehouse(spark, sf001, scratch):
    import os
    from enrichkit.sources.tables import SITE_VISITS
    v = read_table(spark, sf001, SITE_VISITS).select("visit_id", "username", "site")
    url = "jdbc:derby:memory:steps_test;create=true"
    v.write.format("jdbc").option("url", url).option("dbtable", "visits").mode("overwrite").save()
    os.environ["ENRICHKIT_TEST_WAREHOUSE_URL"] = url
    try:
        visits.site_counts_snapshot(spark, "jdbc", {"dbtable": "visits"},
                                    {"url": "ENRICHKIT_TEST_WAREHOUSE_URL"}, f"{scratch}/counts")
    finally:
        del os.environ["ENRICHKIT_TEST_WAREHOUSE_URL"]
    assert rows(spark.read.parquet(f"{scratch}/counts")) == rows(visits.site_counts(v))


def test_launch_plan(spark, sf001):
    decisions = uploads.launch_on_upload(read_table(spark, sf001, UPLOAD_EVENTS))
    none = spark.createDataFrame([("other",)], "name string")
    busy = spark.createDataFrame([("refresh",)], "name string")
    free = uploads.launch_plan(decisions, none, "refresh")
    assert rows(free.where("start").select("event_id")) == rows(decisions.where("triggered").select("event_id"))
    assert uploads.launch_plan(decisions, busy, "refresh").where("start").count() == 0


def test_totals_from_files_snapshot(spark, sf001, scratch):
    from enrichkit.plans import raw_files
    from enrichkit.sources.tables import TRANSACTION_FILES
    lines = read_table(spark, sf001, TRANSACTION_FILES)
    raw_files.amount_totals_from_files_snapshot(lines, f"{scratch}/t", f"{scratch}/q")
    assert rows(spark.read.parquet(f"{scratch}/t")) == rows(raw_files.amount_totals_from_files(lines))
    assert rows(spark.read.parquet(f"{scratch}/q")) == rows(raw_files.validate_transaction_files(lines))


def test_end_to_end_snapshot_with_and_without_intermediates(spark, sf001, scratch):
    from enrichkit.plans import customers
    customers.customer_end_to_end_snapshot(spark, sf001, f"{scratch}/a")
    customers.customer_end_to_end_snapshot(spark, sf001, f"{scratch}/b", f"{scratch}/mid")
    assert rows(spark.read.parquet(f"{scratch}/a")) == rows(spark.read.parquet(f"{scratch}/b"))
    assert spark.read.parquet(f"{scratch}/mid/site_counts").count() > 0


def test_raw_files_final_snapshot_with_quarantine(spark, sf001, scratch):
    from enrichkit.plans import customers, raw_files
    from enrichkit.sources.tables import TRANSACTION_FILES
    customers.customer_end_to_end_raw_files_snapshot(spark, sf001, f"{scratch}/final", f"{scratch}/q")
    assert rows(spark.read.parquet(f"{scratch}/final")) == rows(customers.customer_end_to_end_raw_files_job(spark, sf001))
    lines = read_table(spark, sf001, TRANSACTION_FILES)
    assert rows(spark.read.parquet(f"{scratch}/q")) == rows(raw_files.validate_transaction_files(lines))
