from enrichkit.__main__ import jobs, main
from enrichkit.plans.visits import site_counts_job
from tests.helpers import rows


def test_registry_lists_batch_jobs():
    names = jobs()
    assert {"final_customers", "site_counts", "profile_history", "ingest_transaction_files"} <= set(names)


def test_run_writes_snapshot(spark, sf001, scratch):
    assert main(["run", "site_counts", sf001, f"{scratch}/counts"]) == 0
    assert rows(spark.read.parquet(f"{scratch}/counts")) == rows(site_counts_job(spark, sf001))
