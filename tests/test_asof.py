"""The join to the last earlier row against brute force, on rows made up for the test."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from enrichkit.operators.asof import join_last_before

START = datetime(2026, 1, 1)


def _tables(spark, seed=3):
    rng = random.Random(seed)
    time = lambda: None if rng.random() < 0.05 else START + timedelta(minutes=15 * rng.randrange(40))
    key = lambda: rng.choice(["guest", "guest", "guest", "ann", "", None])
    left = [(i, key(), time()) for i in range(150)]
    right = [(i, key(), time(), rng.choice(["a", "b", None])) for i in range(80)]
    return left, right, (spark.createDataFrame(left, "id int, who string, at timestamp"),
                         spark.createDataFrame(right, "no int, who string, seen timestamp, site string"))


def test_equals_brute_force(spark):
    left, right, (sales, visits) = _tables(spark)
    got = {r.id: (r.no, r.site) for r in join_last_before(sales, visits, "who", "at", "seen", ["no"], ["no", "site"]).collect()}
    want = {}
    for i, who, at in left:
        before = [(seen, no, site) for no, name, seen, site in right if who is not None and name == who and at and seen and seen <= at]
        want[i] = max(before, key=lambda b: b[:2])[1:] if before else (None, None)
    assert got == want


def test_a_frequent_key_spreads_over_tasks(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        _, _, (sales, visits) = _tables(spark)
        joined = join_last_before(sales, visits, "who", "at", "seen", ["no"], ["site"])
        tasks = joined.where("who = 'guest'").select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.unset(coalesce)
    assert tasks > 3
