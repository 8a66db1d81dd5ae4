import pytest

from enrichkit.plans.customers import customer_end_to_end, final_customers, run_staged
from enrichkit.plans.profiles import customer_profiles
from enrichkit.plans.spend import amount_totals
from enrichkit.plans.visits import site_counts
from enrichkit.sources.snapshot import write_snapshot
from enrichkit.sources.tables import API_RESPONSES, PURCHASES, SITE_VISITS, read_table
from tests.helpers import rows


def test_staged_equals_single_plan(spark, sf001, scratch):
    path = run_staged(spark, sf001, scratch)
    staged = spark.read.parquet(path)
    single = customer_end_to_end(read_table(spark, sf001, API_RESPONSES),
                                 read_table(spark, sf001, SITE_VISITS), read_table(spark, sf001, PURCHASES))
    assert staged.columns == single.columns
    assert rows(staged) == rows(single)


def test_refuses_to_overwrite_an_input(spark, sf001, scratch):
    counts = site_counts(read_table(spark, sf001, SITE_VISITS))
    write_snapshot(counts, f"{scratch}/counts")
    with pytest.raises(ValueError):
        write_snapshot(spark.read.parquet(f"{scratch}/counts"), f"{scratch}/counts", reads=[f"{scratch}/counts"])
    with pytest.raises(ValueError):
        write_snapshot(counts, scratch, reads=[f"{scratch}/counts"])


def test_snapshot_replaces_previous(spark, scratch):
    write_snapshot(spark.range(5), f"{scratch}/s")
    write_snapshot(spark.range(2), f"{scratch}/s")
    assert spark.read.parquet(f"{scratch}/s").count() == 2


def test_result_survives_repartitioning(spark, sf001):
    visits = read_table(spark, sf001, SITE_VISITS)
    purchases = read_table(spark, sf001, PURCHASES)
    profiles = customer_profiles(read_table(spark, sf001, API_RESPONSES))
    a = final_customers(profiles, site_counts(visits), amount_totals(purchases))
    b = final_customers(profiles.repartition(7), site_counts(visits.repartition(13)),
                        amount_totals(purchases.repartition(5, "txn_id")))
    assert rows(a) == rows(b)
    assert a.count() == profiles.count()
